"""Tests for piecewise fingerprints and their similarity scores."""

from pyspark.sql import functions as F

from strongroom.llm import fingerprints
from strongroom.llm.fingerprints import (
    TARGET_CHUNKS,
    fingerprint,
    fingerprint_text,
    fingerprint_similarity,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import make_edge_case_rows, generate_text
from tests.samples import make_df

SAMPLE_TEXT = generate_text(1, 900)


def compute_similarities(spark, pairs):
    pairs_df = make_df(spark, pairs, "one string, other string")
    scores = pairs_df.select(
        fingerprint_similarity("one", "other"), fingerprint_similarity("other", "one")
    ).collect()
    assert all(forward == reverse for forward, reverse in scores)
    return [score for score, _ in scores]


def test_compares_signatures_only_at_same_block_size(spark):
    candidates = [
        "8:abcd:xy",
        "8:abzd:qq",
        "16:xz:p",
        "4:zzzzzz:abd",
        "32:xy:abcd",
        None,
    ]
    assert compute_similarities(spark, [("8:abcd:xy", c) for c in candidates]) == [
        1,
        0.75,
        0.5,
        0.75,
        0,
        None,
    ]
    assert compute_similarities(spark, [("1::", "1::"), ("1::", "1:a:b")]) == [1, 0]


def test_similarity_decreases_with_edited_fraction(spark):
    midpoint = len(SAMPLE_TEXT) // 2
    unrelated_text = generate_text(2, 900)
    head = SAMPLE_TEXT[:midpoint]
    tail = SAMPLE_TEXT[midpoint:]
    edited_texts = [
        f"Preface. {SAMPLE_TEXT}",
        f"{head}🛸{tail}",
        head + unrelated_text[:midpoint],
    ]
    pairs = [
        (fingerprint_text(SAMPLE_TEXT), fingerprint_text(text))
        for text in [*edited_texts, unrelated_text]
    ]
    shifted, inserted, half_replaced, unrelated = compute_similarities(spark, pairs)
    assert (
        min(shifted, inserted) > 0.9 and 0.3 < half_replaced < 0.7 and unrelated < 0.2
    )


def test_fingerprint_covers_full_text_and_is_independent_of_buffer_size(monkeypatch):
    text = generate_text(3, 40_000)
    baseline = fingerprint_text(text)
    assert (
        fingerprint_text(text[:-3] + "###")
        != baseline
        != fingerprint_text("###" + text[3:])
    )
    monkeypatch.setattr(fingerprints, "_SLAB_BYTES", 1001)
    assert fingerprint_text(text) == baseline


def test_signature_length_is_bounded_for_repetitive_text():
    for pattern in ("a", "\x00", "ab", "line\n", generate_text(4, 7)):
        for repeats in (1, 100, 20_000):
            assert (
                0
                < len(fingerprint_text(pattern * repeats).split(":")[1])
                <= 2 * TARGET_CHUNKS
            )


def test_fingerprint_column_matches_fingerprint_text_on_edge_cases(
    odd_documents, no_documents
):
    expected = [
        (doc_id, fingerprint_text(text or "")) for doc_id, text in make_edge_case_rows()
    ]
    assert expected[0][1] == "1::"
    assert_same_rows(
        odd_documents.select("doc_id", fingerprint(F.col("text"))), expected
    )
    assert no_documents.select(fingerprint("text")).collect() == []
