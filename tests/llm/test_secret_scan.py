"""Test the secret scanner's DFA against Python's re module. All credentials are fake."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from strongroom.llm import queries
from strongroom.llm.automata import compile_patterns
from strongroom.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    RULES,
    SecretScanner,
    redact_secrets,
    find_secret_spans,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]
SAMPLE_SECRETS = {
    "github": "ghp_" + "Z" * 36,
    "slack": "xoxb-" + "Z-" * 9 + "Z",
    "google": "AIza" + "Z" * 35,
    "stripe": "sk_live_" + "Z" * 24,
    "jwt": "eyJmadeup.eyJmadeup.made-up-signature",
    "bearer": "Bearer made-up-made-up-made-up",
    "url_login": "://nobody:madeup@",
    "private_key": "\n".join(
        [
            "-----BEGIN EC PRIVATE KEY-----",
            *["madeup+/"] * 90,
            "-----END EC PRIVATE KEY-----",
        ]
    ),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in BASE
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_rules_match_reference_regexes():
    fragments = [
        *"password PassWD secret toKen api_key APIKEY to\u212aen \u017fecret".split(),
        *("=", "=", ":", " ", "  ", '"', "'", "\n", "é", "🛸", "-"),
        *("AKIA", "AKIA", "0123", "ABCDEF7"),
        *("abcdef", "0123456789", "x.y/z+", " " * 300, "0" * 300),
    ]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(4000)]
    expected = list(map(base_spans, texts))
    assert SecretScanner(BASE_RULES).spans(pa.array(texts)) == expected
    assert all(
        sum(span[0] == kind for spans in expected for span in spans) > 200
        for kind, *_ in BASE
    )


def test_short_matches_consume_input_and_matches_do_not_cross_rows():
    texts = [
        "token=password = abcdefghijklmnop",
        "0123456789",
        "abcdef0123",
        "token=",
        "z" * 20,
    ]
    assert not any(SecretScanner(RULES).spans(pa.array(texts)))


def test_detects_each_credential_format():
    assert list(SAMPLE_SECRETS) == [rule.kind for rule in FORMAT_RULES]
    spans = SecretScanner(RULES).spans(
        pa.array([f"é {text} é" for text in SAMPLE_SECRETS.values()])
    )
    assert spans == [
        [(kind, 2, 2 + len(text))] for kind, text in SAMPLE_SECRETS.items()
    ]


def test_equivalent_patterns_compile_to_same_minimal_dfa():
    state_counts = [
        len(compile_patterns([p]).accepts)
        for p in ("[ab]*abb", "(a*b*)*(ab){1}b|b?abb")
    ]
    assert state_counts == [5, 5]


def test_vectorized_scan_matches_sequential_states():
    automaton = compile_patterns(["<[^>]*>", "(ab){2,5}c?"], find_starts=True)
    content = "".join(
        Random(2).choices(["<", ">", "ab", "c", "x" * 700], k=400)
    ).encode()
    state, expected = automaton.start, []
    for byte in content:
        expected.append(state := automaton.transitions[state, byte])
    assert automaton.states(np.frombuffer(content, np.uint8)).tolist() == expected


@pytest.mark.parametrize("pattern", [r"\bkey", r"(a)\1", "a+?", "a(?=b)", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_redaction_merges_overlapping_spans(spark):
    text = f"é token = '{'ab' * 10}' and AKIA{'Z' * 16}."
    redacted_df = redact_secrets(documents(spark, [text, ""]).coalesce(1))
    assert_same_rows(redacted_df, [(0, "é [REDACTED]' and [REDACTED]."), (1, "")])


def test_redaction_changes_only_secrets_in_edge_case_rows(
    spark, odd_documents, no_documents
):
    clean_df = odd_documents.filter("doc_id IS DISTINCT FROM 9")
    assert_same_rows(redact_secrets(clean_df), clean_df)
    with_secrets_df, expected_df = (
        clean_df.withColumn("text", F.concat("text", F.lit(f" {suffix}")))
        for suffix in ("0" * 16, "[REDACTED]")
    )
    assert_same_rows(redact_secrets(with_secrets_df), expected_df)
    assert documents(spark, [None]).select(find_secret_spans("text")).collect() == [
        ([],)
    ]
    assert redact_secrets(no_documents).collect() == []


def test_query_returns_span_counts_and_digests_for_sample(spark, sample_dir):
    expected = []
    for row in parquet.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        spans = base_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in BASE]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.document_secrets(spark, sample_dir), expected)
