"""Detect benchmark contamination in documents using fuzzy substring matching.

Texts are case-folded, and each run of characters other than letters, marks and digits is collapsed
to one space. CGK hashing generates candidate windows, which are verified by exact edit distance.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm import cgk
from strongroom.llm.tasks import batch_by_size, to_code_points, map_texts, text_or_empty
from strongroom.operators.lineage import Materialized
from strongroom.operators.relations import MAX_BROADCAST_KEYS, skew_safe_join, union_all

EDIT_RATE = 0.1
TARGET_RECALL = 0.9

# Number of benchmark characters indexed and broadcast at a time; one block takes about 100 MB.
CHARS_PER_BLOCK = 300_000

# The embedding's distortion grows with the number of edits, so longer items are hashed in sections.
SECTION_CHARS = 400

_MATCHES = "array<struct<edits: int, item_id: long>>"
# Windows offset by this many characters can still collide, since their walks may resynchronise.
_DRIFT = 8
_SPACE = np.uint32(ord(" "))


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    target_recall: float = TARGET_RECALL,
    chars_per_block: int = CHARS_PER_BLOCK,
) -> DataFrame:
    """Return each row of ``documents`` as a ``document`` struct with the ``matches`` in its full text.

    A match holds an ``item_id`` and ``edits``, the minimum edit distance from a substring of the
    text to that item, which is at most ``edit_rate`` times the item's length. There are no false
    positives, exact occurrences are always found, and occurrences with the maximum allowed edits
    are found with a probability of about ``target_recall``.

    Null and blank texts never match. Items under seven characters are skipped because they match
    by chance. Duplicate documents get identical results, and duplicate items match once. A large
    benchmark requires one pass over the documents per block, and each pass writes only its matches.
    """
    rows = documents.select(F.struct("*").alias("document"))
    items_df = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty("text").alias("text")
    )
    sorted_items = items_df.distinct().orderBy("item_id", "text").toLocalIterator()
    blocks = batch_by_size(
        sorted_items, lambda item: len(item.text) + 1, chars_per_block
    )
    matches_col = F.array().cast(_MATCHES)
    broadcast_matcher = None
    previous_matches = []
    for block in blocks:
        if broadcast_matcher:
            previous_matches.append(
                _write_matches(rows, matches_col, len(previous_matches))
            )
            broadcast_matcher.destroy()
        matcher = ItemMatcher(block, edit_rate, target_recall)
        broadcast_matcher = documents.sparkSession.sparkContext.broadcast(matcher)
        matches_col = _matches_column(broadcast_matcher)
    rows = rows.withColumn("matches", matches_col)
    return _merge_previous_matches(rows, previous_matches) if previous_matches else rows


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return the documents that match no benchmark item, preserving all columns."""
    matches_df = find_benchmark_matches(documents, benchmark, edit_rate, target_recall)
    return matches_df.filter(F.size("matches") == 0).select("document.*")


class ItemMatcher:
    """Fuzzy-match index over one block of (item id, text) pairs."""

    def __init__(
        self, items: Sequence[tuple[int, str]], edit_rate: float, target_recall: float
    ):
        normalised_items = ((item_id, normalise_text(text)) for item_id, text in items)
        self._items = [
            item for item in normalised_items if len(item[1]) >= cgk.SHORTEST_PASSAGE
        ]
        self._edit_rate = edit_rate
        # By the pigeonhole principle, at least one section's edit rate is no higher than the item's.
        sections, self._origins = [], []
        for item_index, (_, code_points) in enumerate(self._items):
            item_sections = np.array_split(
                code_points, ceil(len(code_points) / SECTION_CHARS)
            )
            sections += item_sections
            self._origins += [
                (item_index, offset)
                for offset in np.cumsum([0, *map(len, item_sections[:-1])]).tolist()
            ]
        self.index = cgk.build_index(sections, edit_rate, target_recall)

    def matches(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """Return the (edits, item id) matches for each text."""
        normalised_texts = [normalise_text(text) for text in texts.to_pylist()]
        matches_by_text = [[] for _ in normalised_texts]
        for (text_index, item_index), candidate_starts in sorted(
            self._nominations(normalised_texts).items()
        ):
            item_id, item = self._items[item_index]
            max_edits = int(self._edit_rate * len(item))
            regions = _candidate_regions(
                candidate_starts, 2 * max_edits + _DRIFT, len(item)
            )
            snippets = {
                _decode_code_points(normalised_texts[text_index][region])
                for region in regions
            }
            edits = min(
                substring_distance(_decode_code_points(item), snippet)
                for snippet in snippets
            )
            if edits <= max_edits:
                matches_by_text[text_index].append((edits, item_id))
        return matches_by_text

    def _nominations(self, texts: list[np.ndarray]) -> dict[tuple[int, int], set[int]]:
        """Return approximate candidate start offsets, keyed by (text index, item index)."""
        text_starts = np.cumsum([0, *map(len, texts[:-1])])
        candidates = defaultdict(set)
        for positions, sections, section_offsets in self.index.candidates(
            np.concatenate(texts)
        ):
            text_indices = np.searchsorted(text_starts, positions, "right") - 1
            match_starts = positions - text_starts[text_indices] - section_offsets
            for text_index, section, match_start in np.transpose(
                [text_indices, sections, match_starts]
            ).tolist():
                item_index, section_start = self._origins[section]
                candidates[text_index, item_index].add(match_start - section_start)
        return candidates


def normalise_text(text: str) -> np.ndarray:
    """Return the code points of the case-folded words, separated by single spaces."""
    code_points = to_code_points(text.casefold())
    is_word_char = _word_character_mask().take(code_points, mode="clip")
    keep_mask = is_word_char.copy()
    keep_mask[1:] |= is_word_char[:-1]
    normalised = np.where(is_word_char, code_points, _SPACE)[keep_mask]
    return normalised[:-1] if len(normalised) and not is_word_char[-1] else normalised


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from any substring of the text to the pattern (Myers, 1999)."""
    if pattern in text:
        return 0
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    # Bit i of v_pos / v_neg marks a vertical delta of +1 / -1 from row i to i + 1 of the DP column.
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = mask
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for character in text:
        match_bits = char_masks[character]
        diag_zero = (((match_bits & v_pos) + v_pos) ^ v_pos | match_bits | v_neg) & mask
        h_pos = v_neg | mask ^ (diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit) - (h_neg >> last_bit)
        min_distance = min(min_distance, distance)
        h_pos = h_pos << 1 & mask
        h_neg = h_neg << 1 & mask
        v_pos = h_neg | mask ^ (diag_zero | h_pos)
        v_neg = h_pos & diag_zero
    return min_distance


def _matches_column(matcher: Broadcast) -> Column:
    return map_texts(
        "document.text", lambda texts: matcher.value.matches(texts), _MATCHES
    )


def _write_matches(rows: DataFrame, found: Column, block_index: int) -> Materialized:
    """Materialise one narrow row per match, deduplicated by text hash as matches depend only on text."""
    matches_df = rows.select(
        "document.text", F.posexplode(found).alias("place", "match")
    )
    entry = F.struct(F.lit(block_index).alias("block"), "place", "match").alias("entry")
    return Materialized(matches_df.select(_digest("text"), entry).distinct())


def _merge_previous_matches(
    rows: DataFrame, previous_matches: Sequence[Materialized]
) -> DataFrame:
    """Prepend matches from previous blocks to each row's. A text has at most one match per item."""
    sorted_matches = F.sort_array(F.collect_list("entry"))["match"].alias("earlier")
    by_digest_df = (
        union_all(block.rows for block in previous_matches)
        .groupBy("digest")
        .agg(sorted_matches)
    )
    if sum(block.count for block in previous_matches) <= MAX_BROADCAST_KEYS:
        by_digest_df = F.broadcast(by_digest_df)
    joined_df = skew_safe_join(
        rows.select("*", _digest("document.text")), by_digest_df, ["digest"], "left"
    )
    all_matches = F.concat(F.coalesce("earlier", F.array()), "matches")
    return joined_df.select("document", all_matches.alias("matches"))


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(text_col, 256)).alias("digest")


def _candidate_regions(starts: set[int], margin: int, length: int) -> Iterator[slice]:
    """Yield a slice of ``length`` at each start, padded by ``margin`` on both sides, merging overlaps."""
    sorted_starts = np.array(sorted(starts))
    for run in np.split(
        sorted_starts, np.flatnonzero(np.diff(sorted_starts) > length + 2 * margin) + 1
    ):
        yield slice(max(run[0] - margin, 0), run[-1] + length + margin)


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


@cache
def _word_character_mask() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LMN" for category in categories), bool)
