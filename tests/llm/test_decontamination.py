"""Test benchmark matching against a dynamic programming reference, and recall on edited copies."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet

from strongroom.llm import cgk, decontamination, queries
from strongroom.llm.decontamination import (
    EDIT_RATE,
    TARGET_RECALL,
    ItemMatcher,
    find_benchmark_matches,
    drop_contaminated,
    normalise_text,
    substring_distance,
)
from tests.comparing import assert_same_rows, settings
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.samples import make_df

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (item_id, generate_text(f"item {item_id}", 12 + item_id)) for item_id in range(50)
]


def plain(text):
    return "".join(map(chr, normalise_text(text)))


def brute_force_edit_distance(pattern, text):
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.r_[
            row[0] + 1, np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1)
        ]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def add_typos(text, num_edits, rng):
    """Return the text with random deletions, substitutions and insertions."""
    chars = list(text)
    for index in rng.sample(range(len(text)), num_edits):
        chars[index] = rng.choice(["", "x", "q", chars[index] + "z"])
    return "".join(chars)


def embed_in_random_text(text, rng):
    return f"{generate_text(rng.random(), rng.randrange(30))} {text} {generate_text(rng.random(), 5)}"


@pytest.fixture(scope="module")
def matcher():
    return ItemMatcher(BENCHMARK_ITEMS, EDIT_RATE, TARGET_RECALL)


def test_bit_parallel_distance_matches_dynamic_programming():
    rng = Random(1)
    for _ in range(300):
        pattern, text = (
            "".join(rng.choices("abc", k=rng.randint(1, n))) for n in (70, 90)
        )
        assert substring_distance(pattern, text) == brute_force_edit_distance(
            pattern, text
        )
    assert substring_distance("abc", "") == 3


def test_cgk_embedding_preserves_symbol_order_and_similarity():
    text = "".join(Random(2).choices("abcdefghijklmnop", k=200))
    strings = [text, text[:20] + text[21:], text[::-1]]
    code_points = np.array(
        [ord(char) for string in strings for char in string], np.uint32
    )
    symbols = cgk.PackedText(code_points, (np.arange(1 << 16) % 16).astype(np.uint8))
    starts, distances = np.array([0, 200, 399]), []
    for seed in range(20):
        walk = cgk.CgkWalk(32, np.random.default_rng(seed))
        embeddings = walk.embed(symbols, starts, starts + 1, 300)
        original, near, far = np.array(
            [embeddings.emitted(step) for step in range(300)]
        ).T
        emitted, source = (
            row[np.r_[True, np.diff(row) != 0]] for row in (original, code_points % 16)
        )
        assert list(emitted) == list(source[: len(emitted)])
        distances.append([(original != near).mean(), (original != far).mean()])
    near_distance, far_distance = np.mean(distances, axis=0)
    assert near_distance < 0.3 and far_distance > 0.85


@pytest.mark.parametrize(
    ("rate", "least"), [(0, 1), (EDIT_RATE / 2, 0.99), (EDIT_RATE, 0.9)]
)
def test_recall_meets_target_and_distances_are_exact(matcher, rate, least):
    rng, cases = Random(3), BENCHMARK_ITEMS * 10
    texts = [
        embed_in_random_text(add_typos(item, int(rate * len(item)), rng), rng)
        for _, item in cases
    ]
    matches_per_text = matcher.matches(pa.array(texts))
    assert sum(map(bool, matches_per_text)) >= least * len(cases)
    for (item_id, item), text, matches in zip(cases[:150], texts, matches_per_text):
        assert matches in (
            [],
            [(brute_force_edit_distance(item, plain(text)), item_id)],
        )


def test_clean_texts_and_heavily_edited_or_partial_items_do_not_match(matcher):
    rng = Random(4)
    texts = [generate_text(seed, 500) for seed in range(100)]
    texts += [
        embed_in_random_text(add_typos(item, len(item) // 4, rng), rng)
        for _, item in BENCHMARK_ITEMS
    ]
    texts += [
        item[start:][: len(item) // 2]
        for _, item in BENCHMARK_ITEMS
        for start in (0, len(item) // 2)
    ]
    assert not any(matcher.matches(pa.array(texts)))


def test_finds_exact_copies_of_any_length_at_any_offset():
    source = generate_text("source", 2000).replace(" ", "")
    for length in (7, 8, 13, 14, 23, 24, 40, 66, 67, 107, 214, 400, 401, 3000):
        item_matcher = ItemMatcher([(1, source[:length])], EDIT_RATE, TARGET_RECALL)
        texts = [f"{'霧z' * 40}"[:offset] + source[:length] for offset in range(70)]
        assert item_matcher.matches(pa.array(texts)) == [[(0, 1)]] * len(texts)


def test_finds_repetitive_item_in_repetitive_text():
    item = "yes no " * 50 + "and that was the end of the long debate at last"
    item_matcher = ItemMatcher([(1, item)], EDIT_RATE / 2, TARGET_RECALL)
    texts = ["yes no " * 20_000 + suffix for suffix in (item, "")]
    assert item_matcher.matches(pa.array(texts)) == [[(0, 1)], []]


def test_unreachable_recall_target_raises(monkeypatch):
    monkeypatch.setattr(cgk, "MAX_WALKS", 2)
    with pytest.raises(ValueError, match="miss the target"):
        ItemMatcher(BENCHMARK_ITEMS, 0.4, 0.99)


def test_matches_are_independent_of_case_punctuation_and_block_size(spark):
    first = BENCHMARK_ITEMS[0][1]
    last = BENCHMARK_ITEMS[5][1]
    texts = [
        first.upper().replace(" ", "!!\n"),
        generate_text(1, 50),
        f"{last} and {first}",
    ]
    benchmark_df = make_df(
        spark,
        [*BENCHMARK_ITEMS[:6], BENCHMARK_ITEMS[0], (7, None), (8, " ?! "), (9, "ka")],
        BENCHMARK_SCHEMA,
    )
    docs_df = documents(spark, texts)
    expected = [(0, [(0, 0)]), (1, []), (2, [(0, 0), (0, 5)])]
    for chars_per_block in (200, 10_000):
        matches_df = find_benchmark_matches(
            docs_df, benchmark_df, chars_per_block=chars_per_block
        )
        assert_same_rows(matches_df.select("document.doc_id", "matches"), expected)


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_multi_pass_matching_checkpoints_only_matches_and_keeps_edge_case_rows(
    spark, odd_documents, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_KEYS", max_broadcast)
    texts = dict(make_edge_case_rows())
    items = [(1, texts[40][-150:]), (2, texts[50][:100]), (3, texts[40][:150])]
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, spark_conf):
            benchmark_df = make_df(spark, items, BENCHMARK_SCHEMA)
            matches_df = find_benchmark_matches(
                odd_documents, benchmark_df, chars_per_block=1
            )
            matches_by_doc = {40: [(0, 1), (0, 3)], 50: [(0, 2)]}
            expected = [
                (doc_id, matches_by_doc.get(doc_id, []))
                for doc_id, _ in make_edge_case_rows()
            ]
            assert_same_rows(matches_df.select("document.doc_id", "matches"), expected)
    bytes_written = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert 0 < bytes_written < len(texts[40]) / 100


def test_drops_edge_case_rows_only_if_contaminated(spark, odd_documents, no_documents):
    texts = dict(make_edge_case_rows())
    benchmark_df = make_df(
        spark, [(1, texts[40][-150:]), (None, texts[50][:100])], BENCHMARK_SCHEMA
    )
    clean_df = odd_documents.filter("doc_id IS NULL OR doc_id NOT IN (40, 50)")
    assert_same_rows(drop_contaminated(odd_documents, benchmark_df), clean_df)
    assert_same_rows(
        drop_contaminated(odd_documents, benchmark_df.limit(0)), odd_documents
    )
    assert drop_contaminated(no_documents, benchmark_df).isEmpty()
    assert (
        drop_contaminated(
            clean_df, make_df(spark, [(1, None)], BENCHMARK_SCHEMA)
        ).count()
        == clean_df.count()
    )


def test_query_lists_all_matching_items_per_document(spark, tmp_path):
    first, second, third = (text for _, text in BENCHMARK_ITEMS[:3])
    # The typo in the first item is intentional.
    texts = [
        f"{first[:-5]}x{first[-5:]} and {third} or {second}",
        second,
        generate_text(1, 50),
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, BENCHMARK_ITEMS[:3], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result_df = queries.benchmark_contamination(spark, str(tmp_path))
    expected = [(0, 1, "1:0,2:0,0:1"), (1, 1, "1:0"), (2, None, ""), (3, None, "")]
    assert_same_rows(result_df.select("doc_id", "closest_item", "matches"), expected)


def test_query_flags_contaminated_sample_documents(spark, sample_dir):
    benchmark_table = parquet.read_table(f"{sample_dir}/benchmark.parquet")
    docs_table = parquet.read_table(f"{sample_dir}/documents.parquet")
    normalised_items = list(map(plain, benchmark_table["text"].to_pylist()))
    normalised_docs = {
        row["doc_id"]: plain(row["text"]) for row in docs_table.to_pylist()
    }
    expected = {
        doc_id
        for doc_id, text in normalised_docs.items()
        if any(item in text for item in normalised_items)
    }
    result = queries.benchmark_contamination(spark, sample_dir).collect()
    assert len(result) == len(normalised_docs) and expected
    assert {row.doc_id for row in result if row.edits == 0} == expected
    assert sum(row.contaminated for row in result) < 1.2 * len(expected)
