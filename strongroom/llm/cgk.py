"""Locality-sensitive hashing (LSH) to find text windows near a set of passages in edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each
step emits the symbol at a pointer, and a random bit for that step and symbol decides whether the
pointer advances. Two walks that diverge at an edit tend to resynchronise, so a small edit distance
maps to a small Hamming distance, and the output at a few sampled steps forms an LSH key.

This implementation repeats the random bits with a short period. A single walk over a text then
contains the embedding of the window at the start of every period, so the cost of scanning a text
is independent of the window size. The trade-off is that each passage must be embedded from every
offset at which a window fits, since a period may start at any of them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count
from math import ceil

import numpy as np

MAX_PERIOD = 32
STEPS_PER_KEY = 11
KEYS_PER_WALK = 3
MAX_WALKS = 300
RECALL_TRIALS = 1000

# Each passage is indexed with the largest window size that is at most WINDOW_SHARE of its length.
# This lets several text windows fall inside one occurrence, each with its own chance to collide.
WINDOW_SIZES = (4, 8, 14, 24, 40, 64, 128)
WINDOW_SHARE = 0.6
SHORTEST_PASSAGE = 7

# Symbols are four bits wide, so one table lookup advances a walk by four steps (a hop), and one
# random memory access, the bottleneck, fetches the symbols for four hops.
_SYMBOL_BITS = 4
_SYMBOL_MASK = 15
_HOP = 4

_LANE_SYMBOLS = 1500
_MAX_FILTER_BITS = 20
_MIXER = np.uint32(0x9E3779B1)


class PackedText:
    """Code points mapped to 4-bit symbols through ``alphabet`` and packed two per byte."""

    def __init__(self, code_points: np.ndarray, alphabet: np.ndarray):
        self.length = len(code_points)
        symbols = np.pad(
            alphabet[code_points.astype(np.uint16)], (0, 17 + len(code_points) % 2)
        )
        pairs = symbols[:-1] | symbols[1:] << _SYMBOL_BITS
        packed = np.concatenate([pairs[::2], pairs[1::2]])
        self._odd_start = len(packed) // 2
        self._words = np.ndarray(len(packed) - 7, "<u8", packed, strides=1)

    def sixteen_from(self, positions: np.ndarray) -> np.ndarray:
        """Return the next 16 symbols at each position as a uint64, first symbol in the low bits."""
        positions = np.minimum(positions, self.length)
        return self._words[(positions >> 1) + (positions & 1) * self._odd_start]


class CgkWalk:
    """A periodic random walk that defines one CGK embedding."""

    def __init__(self, period: int, rng: np.random.Generator):
        self.period = period
        # Each symbol advances the pointer on half of the steps, so a run of one symbol cannot stall it.
        balanced_bits = np.broadcast_to(
            np.arange(period)[:, None] % 2, (period, _SYMBOL_MASK + 1)
        )
        self._step_shifts = (
            rng.permuted(balanced_bits, axis=0).astype(np.uint8) * _SYMBOL_BITS
        )
        all_four_grams = np.arange(1 << _HOP * _SYMBOL_BITS, dtype=np.uint16)
        self._hop_shifts = [
            self.shift(all_four_grams, step, _HOP) for step in range(0, period, _HOP)
        ]

    def embed(
        self, text: PackedText, starts: np.ndarray, ends: np.ndarray, num_steps: int
    ) -> "Embeddings":
        """Walk from all ``starts`` in lockstep, embedding ``num_steps`` from each period before ``ends``."""
        pointers = starts.astype(np.intp)
        window_starts = []
        periods = []
        while (pointers < ends).any():
            window_starts.append(pointers.copy())
            periods.append(self._one_period(text, pointers))
        periods += [
            self._one_period(text, pointers)
            for _ in range((num_steps - 1) // self.period)
        ]
        return Embeddings(self, np.concatenate(window_starts), list(zip(*periods)))

    def shift(
        self, four_grams: np.ndarray, first_step: int, num_steps: int
    ) -> np.ndarray:
        """Return how many bits the pointer advances in ``num_steps`` steps (at most four)."""
        bit_offsets = np.zeros(len(four_grams), np.uint8)
        for shifts in self._step_shifts[first_step : first_step + num_steps]:
            bit_offsets += shifts.take(four_grams >> bit_offsets & _SYMBOL_MASK)
        return bit_offsets

    def _one_period(self, text: PackedText, pointers: np.ndarray) -> list[np.ndarray]:
        """Advance ``pointers`` in place by one period and return the 4-grams read before each hop."""
        hops = []
        for shift_tables in batched(self._hop_shifts, 4):
            lookahead = text.sixteen_from(pointers)
            bit_offsets = np.zeros(len(pointers), np.uint8)
            for shifts in shift_tables:
                hops.append(lookahead.astype(np.uint16))
                shift = shifts.take(hops[-1], mode="clip")
                lookahead >>= shift
                bit_offsets += shift
            pointers += bit_offsets // _SYMBOL_BITS
        return hops


class Embeddings:
    """Overlapping embeddings of the windows that start at the given offsets."""

    def __init__(
        self,
        walk: CgkWalk,
        window_starts: np.ndarray,
        hops: list[tuple[np.ndarray, ...]],
    ):
        self.beginnings = window_starts
        self._walk = walk
        self._hops = hops
        self._by_phase: dict[int, np.ndarray] = {}

    def keys(self, sampled_steps: list[int]) -> np.ndarray:
        """Return each window's LSH key, a hash of the symbols it emits at the sampled steps."""
        keys = np.zeros(len(self.beginnings), np.uint32)
        for pair in batched(sampled_steps, 2):
            keys += self.emitted(pair[0]) * (_SYMBOL_MASK + 1) | self.emitted(pair[-1])
            keys *= _MIXER
        return keys

    def emitted(self, step: int) -> np.ndarray:
        """Return the symbol that each window emits at ``step``."""
        period_index, phase = divmod(step, self._walk.period)
        if phase not in self._by_phase:
            hop, step_in_hop = divmod(phase, _HOP)
            four_grams = np.concatenate(self._hops[hop])
            if step_in_hop:
                four_grams >>= self._walk.shift(
                    four_grams, phase - step_in_hop, step_in_hop
                )
            self._by_phase[phase] = four_grams.astype(np.uint8) & _SYMBOL_MASK
        return self._by_phase[phase][period_index * len(self._hops[0][0]) :][
            : len(self.beginnings)
        ]


class HashTable:
    """LSH table of passage windows, keyed on one sample of steps."""

    def __init__(
        self, sampled_steps: list[int], embeddings: Embeddings, passage_ids: np.ndarray
    ):
        self.sampled_steps = sampled_steps
        keys = embeddings.keys(sampled_steps)
        order = np.argsort(keys, stable=True)
        # Repetitive passages produce duplicate keys. Keep the first and last window, which bound the rest.
        is_boundary = np.r_[
            True, (np.diff(keys[order]) != 0) | (np.diff(passage_ids[order]) != 0), True
        ]
        order = order[is_boundary[:-1] | is_boundary[1:]]
        self._keys = keys[order]
        self._windows = embeddings.beginnings[order].astype(np.int32)
        # A prefilter on the key's high bits rejects nearly all text windows with a single lookup.
        filter_bits = min(len(keys).bit_length() + 4, _MAX_FILTER_BITS)
        self._shift = 32 - filter_bits
        self._filter = np.zeros(1 << filter_bits, bool)
        self._filter[keys >> self._shift] = True

    def collisions(self, text_embeddings: Embeddings) -> tuple[np.ndarray, np.ndarray]:
        """Return the text offset and the passage offset of each pair of windows with equal keys."""
        keys = text_embeddings.keys(self.sampled_steps)
        candidates = np.flatnonzero(self._filter.take(keys >> self._shift, mode="clip"))
        candidates = candidates[np.argsort(keys[candidates])]
        bucket_starts = np.searchsorted(self._keys, keys[candidates], "left")
        is_match = self._keys.take(bucket_starts, mode="clip") == keys[candidates]
        candidates = candidates[is_match]
        bucket_starts = bucket_starts[is_match]
        bucket_sizes = (
            np.searchsorted(self._keys, keys[candidates], "right") - bucket_starts
        )
        entry_offsets = np.repeat(
            bucket_starts - np.cumsum(bucket_sizes) + bucket_sizes, bucket_sizes
        )
        window_starts = self._windows[entry_offsets + np.arange(len(entry_offsets))]
        return (
            np.repeat(text_embeddings.beginnings[candidates], bucket_sizes),
            window_starts,
        )


@dataclass(frozen=True)
class WindowIndex:
    """LSH index of walks and their hash tables, with the measured ``recall`` per window size."""

    alphabet: np.ndarray
    passage_starts: np.ndarray
    repetitions: list[tuple[CgkWalk, list[HashTable]]]
    recall: dict[int, float]

    def candidates(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each table's collisions as (text offsets, passage ids, offsets within passage)."""
        text = PackedText(code_points, self.alphabet)
        for walk, tables in self.repetitions:
            embeddings = _embed_full_text(
                text, walk, 1 + max(t.sampled_steps[-1] for t in tables)
            )
            for table in tables:
                positions, window_starts = table.collisions(embeddings)
                passage_ids = (
                    np.searchsorted(self.passage_starts, window_starts, "right") - 1
                )
                yield positions, passage_ids, window_starts - self.passage_starts[
                    passage_ids
                ]


def build_index(
    passages: Sequence[np.ndarray],
    edit_rate: float,
    target_recall: float,
    seed: int = 0,
) -> WindowIndex:
    """Index passages of code points, adding LSH repetitions until the target recall is reached.

    Recall is measured per window size on copies of the passages with random edits at the full
    ``edit_rate``. Copies with fewer edits have higher recall, and exact copies are always found.
    """
    ids_by_size: dict[int, list[int]] = {}
    for passage_id, passage in enumerate(passages):
        size = max(size for size in WINDOW_SIZES if size <= WINDOW_SHARE * len(passage))
        ids_by_size.setdefault(size, []).append(passage_id)

    code_points, starts = _concat_with_offsets(passages)
    alphabet = _build_balanced_alphabet(code_points)
    text = PackedText(code_points, alphabet)
    repetitions = {}
    recall = {}
    for size, passage_ids in sorted(ids_by_size.items()):
        rng = np.random.default_rng([seed, size])
        valid_starts = [
            starts[i] + np.arange(len(passages[i]) - size + 1) for i in passage_ids
        ]
        window_starts, window_passage_ids = np.concatenate(valid_starts), np.repeat(
            passage_ids, list(map(len, valid_starts))
        )
        # Keep the period short enough that the pointer cannot skip every valid window start.
        period = min(1 << min(map(len, valid_starts)).bit_length() - 1, MAX_PERIOD)
        trials = _RecallTrials(passages, passage_ids, edit_rate, rng)
        for repetition in count():
            if repetition == MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks miss the target; lower it or the edit rate"
                )
            if (period, repetition) not in repetitions:
                repetitions[period, repetition] = CgkWalk(period, rng), []
            walk, walk_tables = repetitions[period, repetition]
            embeddings = walk.embed(text, window_starts, window_starts + 1, 2 * size)
            # A walk takes at least one step per symbol, and two on average. A key sampled from the
            # first half therefore stays inside its window and is guaranteed to find an exact copy.
            spans = [size] * (repetition == 0) + [2 * size] * KEYS_PER_WALK
            tables = [
                HashTable(_sample_steps(span, rng), embeddings, window_passage_ids)
                for span in spans
            ]
            walk_tables += tables
            recall[size] = trials.recall_with(
                WindowIndex(alphabet, starts, [(walk, tables)], {})
            )
            if recall[size] >= target_recall + _sampling_margin(target_recall):
                break
    return WindowIndex(alphabet, starts, list(repetitions.values()), recall)


class _RecallTrials:
    """Estimates recall by tracking which randomly edited passage copies have been found so far."""

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        passage_ids: list[int],
        edit_rate: float,
        rng: np.random.Generator,
    ):
        self._originals = np.resize(rng.permutation(passage_ids), RECALL_TRIALS)
        edited_copies = [
            _apply_random_edits(passages[i], edit_rate, rng) for i in self._originals
        ]
        self._points, self._starts = _concat_with_offsets(edited_copies)
        self._found = np.zeros(RECALL_TRIALS, bool)

    def recall_with(self, index: WindowIndex) -> float:
        """Return the cumulative recall of this index and all previously evaluated ones."""
        for positions, passage_ids, _ in index.candidates(self._points):
            trial_ids = np.searchsorted(self._starts, positions, "right") - 1
            self._found[trial_ids[self._originals[trial_ids] == passage_ids]] = True
        return float(self._found.mean())


def _apply_random_edits(
    passage: np.ndarray, edit_rate: float, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, deletions and insertions, and prepend a random prefix."""
    edit_positions = rng.permutation(len(passage))[: int(edit_rate * len(passage))]
    repeats = np.ones(len(passage), np.intp)
    repeats[edit_positions] = rng.integers(3, size=len(edit_positions))
    edited = np.repeat(passage, repeats)
    replace_positions = (np.cumsum(repeats) - 1)[
        edit_positions[repeats[edit_positions] > 0]
    ]
    edited[replace_positions] = rng.integers(1 << 16, size=len(replace_positions))
    return np.concatenate([rng.choice(passage, MAX_PERIOD), edited])


def _sampling_margin(recall: float) -> float:
    """Return two standard errors of the recall estimate, capped at ``1 - recall``."""
    return min(2 * (recall * (1 - recall) / RECALL_TRIALS) ** 0.5, 1 - recall)


def _sample_steps(num_steps: int, rng: np.random.Generator) -> list[int]:
    """Sample steps, stratified as adjacent steps often emit the same symbol. Hop-aligned steps are cheapest."""
    stride = _HOP if num_steps > _HOP * STEPS_PER_KEY else 1
    bin_edges = np.linspace(
        0, num_steps // stride, min(STEPS_PER_KEY, num_steps) + 1
    ).astype(int)
    return (stride * rng.integers(bin_edges[:-1], bin_edges[1:])).tolist()


def _embed_full_text(text: PackedText, walk: CgkWalk, num_steps: int) -> Embeddings:
    """Embed a whole text, split into overlapping lanes to vectorise the otherwise sequential walk."""
    lane_length = min(ceil(text.length**0.5) + 1, _LANE_SYMBOLS)
    starts = np.arange(0, text.length + 1, lane_length)
    return walk.embed(
        text, starts, np.minimum(starts + lane_length, text.length + 1), num_steps
    )


def _concat_with_offsets(
    strings: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.concatenate([np.empty(0, np.uint32), *strings])
    return code_points, np.cumsum([0, *map(len, strings[:-1])])


def _build_balanced_alphabet(code_points: np.ndarray) -> np.ndarray:
    """Assign characters to symbols in snake order of frequency, to balance symbol frequencies."""
    frequencies = np.bincount(code_points.astype(np.uint16), minlength=1 << 16)
    ranks = np.argsort(np.argsort(-frequencies, stable=True))
    return (np.where(ranks >> _SYMBOL_BITS & 1, ~ranks, ranks) & _SYMBOL_MASK).astype(
        np.uint8
    )
