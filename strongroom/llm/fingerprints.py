"""Document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last seven bytes determines chunk boundaries, so an edit only affects nearby
boundaries. Each chunk is hashed to one character of a signature. The fingerprint format is
``block size:signature:signature at twice the block size``.
"""

import string

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.llm.tasks import map_each_text

CONTEXT_BYTES = 7

# Each text uses the smallest block size that yields at most this many chunks on average.
TARGET_CHUNKS = 64

_SYMBOLS = np.frombuffer(f"{string.ascii_letters}{string.digits}+/".encode(), np.uint8)
_SYMBOL_BITS = 6
_HASH_BITS = 32
_MIXERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_SLAB_BYTES = 1 << 16


def fingerprint(text: Column | str) -> Column:
    """Fingerprint the full text, whatever its length. Null is treated as empty and gives ``1::``.

    The result depends only on the text, so identical texts have identical fingerprints.
    """
    return map_each_text(text, fingerprint_text, "string")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    Signatures with the same block size score 1 minus their edit distance divided by the longer
    length. Fingerprints whose block sizes differ by more than 2x are not comparable and score 0.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _split_fingerprint(left),
        _split_fingerprint(right),
    )
    same_size_score = F.greatest(
        _edit_similarity(left_fine, right_fine),
        _edit_similarity(left_coarse, right_coarse),
    )
    return (
        F.when(left_size == right_size, same_size_score)
        .when(left_size * 2 == right_size, _edit_similarity(left_coarse, right_fine))
        .when(left_size == right_size * 2, _edit_similarity(left_fine, right_coarse))
        .when(left_size != right_size, 0.0)
    )


def fingerprint_text(text: str) -> str:
    """Compute the fingerprint of a single string."""
    hashes = _rolling_hashes(text.encode())
    if not len(hashes):
        return "1::"
    level = ((len(hashes) - 1) // TARGET_CHUNKS).bit_length()
    # Repetitive text yields far too few or too many chunks. Adjust the block size; never truncate.
    while level and len(_chunk_starts(hashes, level)) < TARGET_CHUNKS // 4:
        level -= 1
    while len(starts := _chunk_starts(hashes, level)) > TARGET_CHUNKS * 2:
        level += 1
    coarse_starts = _chunk_starts(hashes, level + 1)
    return f"{1 << level}:{_compute_signature(hashes, starts)}:{_compute_signature(hashes, coarse_starts)}"


def _rolling_hashes(content: bytes) -> np.ndarray:
    """Return the hash of the sliding window that ends at each byte."""
    padded = bytes(7) + content
    windows = np.ndarray(len(content), "<u8", padded, strides=1)
    hashes = np.empty(len(content), np.uint32)
    for start in range(0, len(content), _SLAB_BYTES):
        batch = slice(start, start + _SLAB_BYTES)
        hashes[batch] = _mix_hashes(windows[batch] >> 8 * (8 - CONTEXT_BYTES)) >> (
            64 - _HASH_BITS
        )
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values + 1) * _MIXERS[0]
    return (values ^ values >> 32) * _MIXERS[1]


def _chunk_starts(hashes: np.ndarray, level: int) -> np.ndarray:
    """Return chunk start offsets. On average, one hash in 2 ** ``level`` triggers a boundary."""
    triggers = np.flatnonzero(hashes[:-1] < (1 << _HASH_BITS) >> level)
    return np.concatenate([[0], triggers + 1])


def _compute_signature(hashes: np.ndarray, starts: np.ndarray) -> str:
    chunk_hashes = np.add.reduceat(hashes, starts, dtype=np.uint32).astype(np.uint64)
    return _SYMBOLS[_mix_hashes(chunk_hashes) >> (64 - _SYMBOL_BITS)].tobytes().decode()


def _split_fingerprint(fingerprint_col: Column | str) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        F.split_part(fingerprint_col, F.lit(":"), F.lit(part)) for part in (1, 2, 3)
    )
    return block_size.cast("long"), fine, coarse


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right), F.lit(1)
    )
