"""Test SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import re
from random import Random

import numpy as np
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strongroom.llm import queries
from strongroom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    simhash,
)
from tests.comparing import assert_same_rows, settings
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.samples import make_df


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_clusters(fingerprints, max_distance):
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_simhash_matches_reference_on_edge_cases(odd_documents):
    result_df = odd_documents.select(
        "doc_id", F.format_string("%016x", simhash("text"))
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, f"{reference_simhash(text):016x}")
            for doc_id, text in make_edge_case_rows()
        ],
    )


@pytest.mark.parametrize(("distance", "long_list"), [(3, 512), (3, 8), (6, 20), (1, 3)])
def test_splitting_large_buckets_preserves_connected_components(
    spark, distance, long_list
):
    """Cover sparse near neighbours and a dense cluster that differs in only two bytes."""
    rng, values = Random(distance), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(5):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            values.add(value)
    values |= {
        value ^ rng.getrandbits(8) << 56 ^ rng.getrandbits(8) << 8 for _ in range(90)
    }
    fingerprints = dict(enumerate(values))
    signed_values = np.array(list(values), np.uint64).astype(np.int64).tolist()
    nodes_df = make_df(
        spark, list(enumerate(signed_values)), "node long, fingerprint long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = link_fingerprints(nodes_df, distance, long_list).collect()
    assert find_connected_components(fingerprints, edges) == brute_force_clusters(
        fingerprints, distance
    )


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 3000)
    texts = [
        generate_text(2, 50),
        text,
        text.upper(),
        f"{text} more",
        *[generate_text(3, 50)] * 200,
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, texts))
    assert_same_rows(deduplicated_df.select("doc_id"), [(0,), (1,), (4,)])


def test_duplicate_id_keeps_text_that_is_cluster_representative(spark):
    rows = [
        (1, generate_text(1, 50)),
        (5, generate_text(1, 50)),
        (5, generate_text(2, 50)),
        (6, generate_text(2, 50)),
    ]
    assert_same_rows(
        drop_near_duplicates(make_df(spark, rows, DOCUMENT_SCHEMA)), [rows[0], rows[2]]
    )


def test_drops_only_blank_and_duplicate_edge_case_rows(odd_documents, no_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        zip(dict(make_edge_case_rows()).keys() - {1, 2}),
    )
    assert find_near_duplicate_groups(odd_documents).count() == len(
        make_edge_case_rows()
    )
    assert drop_near_duplicates(no_documents).collect() == []


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = parquet.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in brute_force_clusters(fingerprints, 3).items()
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
