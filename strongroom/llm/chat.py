"""Format conversations as token ids and loss masks, applying the chat template at token level.

Each text is tokenised separately and placed between special token ids, so no token spans two turns
and no text can encode to a marker. Literal markers in the text are also escaped, which keeps the
decoded transcript unambiguous for tools that parse it as a string.
"""

import base64
import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.tasks import batch_by_size, map_batches, map_rows, text_or_empty
from strongroom.operators.lineage import Materialized
from strongroom.operators.relations import broadcast_if_small, skew_safe_join

ASSISTANT_ROLE = "assistant"

# Opening and closing markers for each role. For any other role, the role name goes between the
# first two OTHER_ROLE_MARKERS, and the third closes the turn.
TURN_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT_ROLE: ("<s>", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[END]")
MARKERS = (
    *(marker for pair in TURN_MARKERS.values() for marker in pair),
    *OTHER_ROLE_MARKERS,
)

# Pre-tokenisation pattern expected by byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TURNS_PER_SECTION = 1024
CHARS_PER_PART = 1 << 20

_PART_KEY_SCHEMA = "conv_id long, section long, part int, is_whole boolean"

_NEEDS_ESCAPE = re.compile(rf"\\|(?={'|'.join(map(re.escape, MARKERS))}).")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
# The tokeniser cannot handle unbounded runs, so long texts are chunked, at word ends where possible.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,20000}\Z|.{0,19999}\S(?=\s)|.{20000}", re.DOTALL)


def format_conversations(
    turns_df: DataFrame,
    ranks_path: str,
    learn_stop: bool = True,
    turns_per_section: int = TURNS_PER_SECTION,
    chars_per_part: int = CHARS_PER_PART,
) -> DataFrame:
    """Build ``input_ids`` and ``loss_mask`` from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    The mask covers assistant text and, with ``learn_stop``, the closing marker of each assistant
    turn. A typical conversation produces one row with ``is_whole`` set. A very large one is
    partitioned by ``section`` (a range of turn numbers), and each section is split at turn
    boundaries into parts. Concatenate its rows in (``section``, ``part``) order to reassemble it.

    A null text or role is treated as empty. Null turn numbers sort last, and ties are broken by role
    and text. Duplicate rows are kept as repeated turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    keyed_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.expr(f"turn DIV {turns_per_section:d}").alias("section"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    section_counts_df = keyed_df.groupBy("conv_id").agg(
        F.count_distinct(F.struct("section")).alias("sections")
    )
    multi_section_df = broadcast_if_small(
        Materialized(section_counts_df.filter(F.col("sections") > 1))
    )
    partitioned_df = skew_safe_join(
        keyed_df, multi_section_df, ["conv_id"], "left"
    ).repartition("conv_id", "section")
    ranks = _broadcast_ranks(turns_df.sparkSession, ranks_path)
    return map_rows(
        partitioned_df.sortWithinPartitions(*keyed_df.columns),
        partial(_format_partition, ranks, learn_stop, chars_per_part),
        f"{_PART_KEY_SCHEMA}, input_ids array<int>, loss_mask array<boolean>",
    )


def audit_conversations(formatted_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode formatted conversations and compute checksums of the model input and loss targets.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` over the newline-terminated roles and
    texts, ``loss_chars`` and ``loss_sha256`` for the text covered by the loss mask, and the
    transcript length as ``formatted_chars`` and ``n_tokens``. Single-row conversations are hashed
    before the shuffle. Hashing is order-dependent, so the parts of a split conversation are
    shuffled to one task and streamed through it one at a time.
    """
    decoded_df = map_batches(
        formatted_df.select(
            "conv_id", "section", "part", "is_whole", "input_ids", "loss_mask"
        ),
        partial(
            _decode_partition, _broadcast_ranks(formatted_df.sparkSession, ranks_path)
        ),
        f"{_PART_KEY_SCHEMA}, seen binary, learned binary, counts array<long>",
    )
    sort_keys = "conv_id", F.asc_nulls_last("section"), "part"
    return map_rows(
        decoded_df.repartition("conv_id").sortWithinPartitions(*sort_keys),
        _digest_partition,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, n_tokens long",
    )


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each marker."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return _ESCAPED.sub(r"\1", text)


class ChatTemplate:
    """Byte-level BPE tokeniser built from a rank file's contents, with markers as special tokens."""

    def __init__(self, ranks: bytes):
        lines = map(bytes.split, ranks.splitlines())
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in lines}
        # These vocabularies reserve the id after the last rank for the end-of-document token.
        self.first_reserved = max(vocabulary.values()) + 2
        self._reserved = {
            marker: self.first_reserved + i for i, marker in enumerate(MARKERS)
        }
        self._roles = {
            self._reserved[pair[0]]: role for role, pair in TURN_MARKERS.items()
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary,
            special_tokens=self._reserved,
        )

    def assemble(
        self, turns: Sequence[tuple[str, str]], learn_stop: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for a sequence of (role, text) turns."""
        segments, loss_segments = [], []
        for role, text in turns:
            *opening, closing = (
                [self._reserved[m]] for m in TURN_MARKERS.get(role, OTHER_ROLE_MARKERS)
            )
            if role not in TURN_MARKERS:
                opening.insert(1, self._encode(role))
            segments += [*opening, self._encode(text), closing]
            loss_segments += [len(segments) - 2] * (role == ASSISTANT_ROLE)
        starts = np.cumsum([0, *map(len, segments)])
        loss_segments = np.array(loss_segments, np.intp)
        mask_deltas = np.zeros(starts[-1] + 1, np.int8)
        mask_deltas[starts[loss_segments]] += 1
        mask_deltas[starts[loss_segments + 1 + learn_stop]] -= 1
        ids = np.concatenate([np.array(segment, np.int32) for segment in segments])
        return ids, np.cumsum(mask_deltas[:-1]) > 0

    def transcript(self, ids: np.ndarray) -> str:
        """Decode token ids to text, keeping markers and escapes."""
        return self._encoding.decode(ids.tolist(), errors="strict")

    def turns(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn."""
        segments = pairwise([*np.flatnonzero(ids >= self.first_reserved), len(ids)])
        for start, end in segments:
            role = self._roles.get(ids[start])
            if ids[start] == self._reserved[OTHER_ROLE_MARKERS[0]]:
                role, (start, end) = self._original(ids[start + 1 : end]), next(
                    segments
                )
            if role is not None:
                yield role, self._original(ids[start + 1 : end])

    def learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped text covered by the loss mask, excluding markers."""
        return self._original(ids[mask & (ids < self.first_reserved)])

    def _encode(self, text: str) -> list[int]:
        chunks = _TEXT_CHUNK_PATTERN.findall(escape(text))
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]

    def _original(self, ids: np.ndarray) -> str:
        return unescape(self.transcript(ids))


def _broadcast_ranks(spark: SparkSession, path: str) -> Broadcast:
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(maxsize=1)
def _get_worker_template(ranks: bytes) -> ChatTemplate:
    return ChatTemplate(ranks)


def _format_partition(
    ranks: Broadcast, learn_stop: bool, chars_per_part: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    template = _get_worker_template(ranks.value)
    marker_chars = len("".join(OTHER_ROLE_MARKERS))
    for (conv_id, section, num_sections), section_rows in groupby(
        rows, itemgetter(0, 1, 5)
    ):
        turns = map(itemgetter(3, 4), section_rows)
        parts = batch_by_size(
            turns, lambda turn: len(turn[1]) + marker_chars, chars_per_part
        )
        for part_index, (part, next_part) in enumerate(pairwise(chain(parts, [None]))):
            is_whole = not (num_sections or part_index or next_part)
            yield conv_id, section, part_index, is_whole, *template.assemble(
                part, learn_stop
            )


def _decode_partition(
    ranks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each part's turns and loss text, or only their digests for a single-row conversation."""
    template = _get_worker_template(ranks.value)
    for *scalars, id_list, mask_list in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        *part_key, is_whole = (scalar.as_py() for scalar in scalars)
        ids, mask = np.asarray(id_list.values), np.asarray(mask_list.values)
        turn_texts = [f"{role}\n{text}\n" for role, text in template.turns(ids)]
        loss_text = template.learned_text(ids, mask)
        payloads = ["".join(turn_texts).encode(), loss_text.encode()]
        if is_whole:
            payloads = [hashlib.sha256(payload).digest() for payload in payloads]
        counts = [
            len(turn_texts),
            len(loss_text),
            len(template.transcript(ids)),
            len(ids),
        ]
        yield *part_key, is_whole, *payloads, counts


def _digest_partition(parts: Iterator[tuple]) -> Iterator[tuple]:
    for (conv_id, is_whole), conv_parts in groupby(parts, itemgetter(0, 3)):
        turns_hasher = hashlib.sha256()
        loss_hasher = hashlib.sha256()
        totals = np.zeros(4, np.int64)
        for *_, turns_bytes, loss_bytes, counts in conv_parts:
            turns_hasher.update(turns_bytes)
            loss_hasher.update(loss_bytes)
            totals += counts
        if not is_whole:
            turns_bytes = turns_hasher.digest()
            loss_bytes = loss_hasher.digest()
        n_turns, loss_chars, formatted_chars, n_tokens = totals.tolist()
        yield conv_id, n_turns, turns_bytes.hex(), loss_chars, loss_bytes.hex(), formatted_chars, n_tokens
