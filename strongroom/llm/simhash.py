"""Near-duplicate detection with SimHash and an inverted index of fingerprint bytes.

Two 64-bit fingerprints within Hamming distance d share at least 8 - d bytes. Each fingerprint is
therefore indexed by (position, byte), shared bytes are counted for the pairs in each posting list,
and the Hamming distance is computed only for candidate pairs that reach that minimum.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strongroom.llm.tasks import map_batches, map_texts, deterministic_salt
from strongroom.operators.graphs import connected_components
from strongroom.operators.lineage import Materialized, materialize
from strongroom.operators.ranking import first_per_key
from strongroom.operators.relations import broadcast_if_small, skew_safe_join, union_all

SEED = 42
FINGERPRINT_BYTES = 8
MAX_POSTING_LIST_SIZE = 512

_SHINGLES_PER_BATCH = 50_000
_POSTING_KEY_COLUMNS = ["positions", "bytes"]


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the full text's fingerprint, setting each bit that is set in over half its shingle hashes.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms one shingle. A null text, or one with no words, has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return np.frombuffer(
            b"".join(_fingerprint(c, shingle_words) for c in contents), "<i8"
        )

    return map_texts(text, compute_fingerprints, "long")


def find_near_duplicate_groups(
    documents_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the group's smallest id.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``, so all
    texts with no words form one group. Every input row, including duplicates, produces one output
    row, and other columns are ignored. A row with a null id can only inherit the group of an
    identical fingerprint, if one exists.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        documents_df.select(
            "doc_id", fingerprint, deterministic_salt("doc_id").alias("salt")
        )
    )
    # Collapse identical fingerprints into one node. Labels are joined back on a salted key to avoid skew.
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint")
        .agg(
            F.min("doc_id").cast("long").alias("node"),
            F.collect_set("salt").alias("salts"),
        )
        .filter(F.isnotnull("node"))
    )
    edges_df = link_fingerprints(nodes_df, max_distance)
    components_df = connected_components(nodes_df.select("node").distinct(), edges_df)
    labels_df = nodes_df.join(components_df, "node").select(
        "fingerprint",
        F.explode("salts").alias("salt"),
        F.col("component").alias("component_id"),
    )
    labelled_df = fingerprints_df.join(labels_df, ["fingerprint", "salt"], "left")
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate by keeping the document with the smallest id in each group, with all its columns.

    If several rows in a group share that id, one with the smallest text is kept. Rows with a null
    id are always kept.
    """
    groups_df = find_near_duplicate_groups(
        documents_df, shingle_words, max_distance
    ).dropna(subset="doc_id")
    is_canonical = F.col("doc_id") == F.col("component_id")
    is_repeated_id = F.col("rows") > 1
    duplicate_ids = Materialized(
        groups_df.groupBy("doc_id")
        .agg(F.bool_and(is_canonical).alias("leads"), F.count("*").alias("rows"))
        .filter(~F.col("leads") | is_repeated_id),
        repeated_ids=F.count_if(is_repeated_id),
    )
    keyed_df = documents_df.select("doc_id", F.struct("*").alias("row"))
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    if duplicate_ids.aggregates["repeated_ids"]:
        repeated_df = keyed_df.join(
            duplicate_ids.rows.filter(is_repeated_id), "doc_id", "left_semi"
        )
        fingerprinted_df = repeated_df.withColumn(
            "fingerprint", simhash("row.text", shingle_words)
        )
        canonical_df = fingerprinted_df.join(
            groups_df.filter(is_canonical), ["doc_id", "fingerprint"], "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            first_per_key(canonical_df, ["doc_id"], ["row.text"]).select(
                *keyed_df.columns
            )
        )
    return deduplicated_df.select("row.*")


def link_fingerprints(
    nodes_df: DataFrame, max_distance: int, max_list_size: int = MAX_POSTING_LIST_SIZE
) -> DataFrame:
    """Return edges connecting each ``node`` to all whose ``fingerprint`` is within ``max_distance``.

    Fingerprints must be distinct. A posting list with more than ``max_list_size`` entries is
    replaced by its intersections with the lists of later positions, which adds one shared byte to
    its key. No pair is missed: a pair that reaches the minimum number of shared bytes has its n-th
    shared byte among the first ``max_distance`` + n. Each list yields a spanning forest of its
    verified pairs, so edges never outnumber postings.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"only distances below {FINGERPRINT_BYTES} guarantee a shared byte"
        )
    postings_df = nodes_df.select(
        "node",
        "fingerprint",
        F.lit(0).cast("long").alias("positions"),
        F.lit(-1).alias("last"),
    )
    posting_list_dfs = []
    for shared_bytes in range(FINGERPRINT_BYTES - max_distance):
        postings_df = _extend_posting_keys(postings_df, max_distance + shared_bytes)
        hot_keys = Materialized(
            postings_df.groupBy(*_POSTING_KEY_COLUMNS)
            .count()
            .filter(F.col("count") > max_list_size)
        )
        if not hot_keys.count:
            posting_list_dfs.append(_hash_posting_keys(postings_df))
            break
        with_counts_df = materialize(
            skew_safe_join(postings_df, hot_keys.rows, _POSTING_KEY_COLUMNS, "left")
        )
        posting_list_dfs.append(
            _hash_posting_keys(with_counts_df.filter(F.isnull("count")))
        )
        postings_df = with_counts_df.filter(F.isnotnull("count"))
    else:
        posting_list_dfs.append(_tile_long_lists(postings_df, max_list_size))
    sorted_postings_df = (
        union_all(posting_list_dfs).repartition("list").sortWithinPartitions("list")
    )
    return map_batches(
        sorted_postings_df,
        partial(_link_posting_lists, max_distance),
        "source long, target long",
    )


def _fingerprint(content: bytes, shingle_words: int) -> bytes:
    words = content.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts = np.zeros(8 * FINGERPRINT_BYTES, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(len(batch), -1)
            .sum(0, np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _extend_posting_keys(postings_df: DataFrame, max_position: int) -> DataFrame:
    """Extend each key by one byte. ``positions`` masks the key's bytes and ``bytes`` holds their values."""
    next_position = F.explode(F.sequence(F.col("last") + 1, F.lit(max_position))).alias(
        "last"
    )
    return (
        postings_df.select("node", "fingerprint", "positions", next_position)
        .withColumn("positions", F.expr("positions | shiftleft(255L, 8 * last)"))
        .withColumn("bytes", F.col("fingerprint").bitwiseAND(F.col("positions")))
    )


def _hash_posting_keys(postings_df: DataFrame, *tile_keys: Column) -> DataFrame:
    return postings_df.select(
        F.xxhash64(*_POSTING_KEY_COLUMNS, *tile_keys).alias("list"),
        "node",
        "fingerprint",
    )


def _tile_long_lists(postings_df: DataFrame, max_list_size: int) -> DataFrame:
    """Split the remaining oversized posting lists into blocks and emit one list per pair of blocks."""
    num_blocks = F.ceil(F.col("count") / max_list_size)
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_block = F.col("other")
    paired_df = postings_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    return _hash_posting_keys(
        paired_df.filter(block != other_block),
        F.least(block, other_block),
        F.greatest(block, other_block),
    )


def _link_posting_lists(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        postings = np.hstack(
            [carryover, [column.to_numpy() for column in batch.columns]]
        )
        last_list_start = np.searchsorted(postings[0], postings[0, -1])
        yield from _find_spanning_edges(*postings[:, :last_list_start], max_distance)
        carryover = postings[:, last_list_start:]
    yield from _find_spanning_edges(*carryover, max_distance)


def _find_spanning_edges(
    list_ids: np.ndarray, nodes: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Return spanning forest edges by comparing postings 1, 2, ... apart, vectorised across lists."""
    fingerprints = fingerprints.astype(np.uint64)
    indices = np.arange(len(list_ids))
    roots, left, offset = indices.copy(), indices, 1
    remaining_in_list = np.searchsorted(list_ids, list_ids, "right") - indices - 1
    while len(left := left[remaining_in_list[left] >= offset]):
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= FINGERPRINT_BYTES - max_distance)
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        _union_components(roots, verified, verified + offset)
        offset += 1
    non_roots = np.flatnonzero(roots != indices)
    return zip(nodes[roots[non_roots]].tolist(), nodes[non_roots].tolist())


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
