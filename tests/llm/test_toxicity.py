"""Held-out accuracy tests for the factorization machine. All insults and groups are synthetic."""

from itertools import combinations
from math import exp
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strongroom.llm import queries, toxicity
from strongroom.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    drop_toxic,
    fit_terms,
    fit_toxicity_model,
    hashed_terms,
)
from strongroom.sources.inputs import read_input
from tests.comparing import assert_same_rows
from tests.llm.samples import documents, generate_text
from tests.samples import make_df

LABEL_SCHEMA = "doc_id long, toxic int"


def make_xor_examples(seed, count):
    """Generate texts whose label depends on the adjective-group pair, not on any single word."""
    rng = Random(seed)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(count)]
    adjectives = ("slow", "shiny")
    groups = ("imps", "elves")
    texts = [
        f"{adjectives[a]} {generate_text(rng.random(), 15)} {groups[b]}"
        for a, b in pairs
    ]
    return texts, np.array([a == b for a, b in pairs])


@pytest.fixture(scope="module")
def corpus(spark, with_clashes):
    texts = [
        f"{generate_text(n, 40)} {'Blockhead!' * (n % 4 == 0)}" for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return with_clashes(documents(spark, [*texts, None])), make_df(
        spark, [*labels, (400, 0)], LABEL_SCHEMA
    )


def test_learns_interactions_that_a_linear_model_cannot():
    (texts, labels), (test_texts, test_labels) = make_xor_examples(
        1, 1000
    ), make_xor_examples(2, 400)

    def accuracy(factors):
        model = fit_terms(
            list(map(hashed_terms, texts)), labels, TrainingConfig(factors=factors)
        )
        return np.mean(
            [model.score_text(text) >= 0.5 for text in test_texts] == test_labels
        )

    assert accuracy(factors=8) > 0.97 and accuracy(factors=0) < 0.6


def test_learns_interactions_between_rare_neutral_terms():
    def pad_texts(texts):
        return [f"{text} {generate_text(text, 65)}" for text in texts]

    (xor_texts, labels), (test_texts, test_labels) = make_xor_examples(
        1, 320
    ), make_xor_examples(2, 400)
    other_texts = [generate_text(n, 15) + " oaf" * (n % 2) for n in range(3680)]
    examples = list(map(hashed_terms, pad_texts([*xor_texts, *other_texts])))
    model = fit_terms(
        examples, np.r_[labels, np.arange(3680) % 2 == 1], TrainingConfig()
    )
    predictions = [
        model.score_text(text) >= THRESHOLD for text in pad_texts(test_texts)
    ]
    assert np.mean(predictions == test_labels) > 0.95


def test_term_dropout_generalizes_from_multiple_insults_to_one():
    insults = ["dolt", "oaf", "lout", "cad", "boor", "twit"]
    rng = Random(3)
    labels = np.arange(1200) % 8 == 0
    suffixes = [" ".join(rng.sample(insults, 3 * int(toxic))) for toxic in labels]
    examples = [
        hashed_terms(f"{generate_text(n, 15)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]

    def recall(config):
        model = fit_terms(examples, labels, config)
        single_insult_texts = [
            f"{generate_text(n, 15)} {insults[n % len(insults)]}"
            for n in range(5000, 5200)
        ]
        assert all(
            model.score_text(generate_text(n, 15)) < THRESHOLD
            for n in range(6000, 6200)
        )
        return np.mean(
            [model.score_text(text) >= THRESHOLD for text in single_insult_texts]
        )

    assert (
        recall(TrainingConfig()) > 0.95 and recall(TrainingConfig(term_dropout=0)) < 0.5
    )


def test_score_sums_linear_and_pairwise_terms():
    rng = np.random.default_rng(1)
    text = "Some plain words, some WORDS"
    terms = np.union1d(hashed_terms(text), hashed_terms("others that are absent"))
    weights = rng.normal(0, 0.3, len(terms))
    factors = rng.normal(0, 0.3, (len(terms), 3))
    term_indices = np.flatnonzero(np.isin(terms, hashed_terms(text)))
    pairwise_sum = sum(
        factors[i] @ factors[j] for i, j in combinations(term_indices, 2)
    )
    expected = 1 / (1 + exp(1 - weights[term_indices].sum() - pairwise_sum))
    model = toxicity.ToxicityModel(terms, -1, weights, factors)
    assert model.score_text(f"{text} unknown") == pytest.approx(expected)


def test_drops_only_toxic_documents(corpus, odd_documents, no_documents):
    model = fit_toxicity_model(*corpus)
    assert_same_rows(drop_toxic(odd_documents, model), odd_documents)
    toxic_df = odd_documents.withColumn(
        "text", F.concat_ws(" ", "text", F.lit("BLOCKHEAD"))
    )
    assert (
        drop_toxic(toxic_df, model).collect()
        == drop_toxic(no_documents, model).collect()
        == []
    )
    assert 0 < model.score_text("") < THRESHOLD


def test_training_sample_respects_limits_and_ignores_row_order(corpus, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "fit_terms",
        lambda examples, *_: [terms.tolist() for terms in examples],
    )
    docs_df, labels_df = corpus
    sample = fit_toxicity_model(
        docs_df, labels_df.filter("doc_id < 400"), max_examples=30
    )
    shuffled = docs_df.union(docs_df).repartition(3), labels_df.filter(
        "doc_id < 400"
    ).repartition(2)
    assert (
        len(sample) == 30 and fit_toxicity_model(*shuffled, max_examples=30) == sample
    )
    assert (
        800
        < sum(map(len, fit_toxicity_model(docs_df, labels_df, max_example_terms=1000)))
        <= 1000
    )


def test_training_sample_deduplicates_texts(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "fit_terms",
        lambda examples, labels, _: zip(map(len, examples), labels),
    )
    docs_df = documents(spark, ["a"] * 100 + ["a b", "a b", "a b c", None, ""])
    labels_df = make_df(
        spark, [(n, int(n in (0, 101))) for n in range(105)], LABEL_SCHEMA
    )
    sample = fit_toxicity_model(docs_df, labels_df, max_examples=4)
    assert sorted(sample) == [(0, False), (1, False), (2, True), (3, False)]


@pytest.mark.parametrize("ending", ["", " copy {}"], ids=["exact", "near"])
def test_duplicates_of_a_long_text_do_not_displace_toxic_examples(spark, ending):
    def make_example(n):
        return (
            f"{generate_text(n, 15)} zz{n // 4 % 30}"
            if n % 4 == 0
            else generate_text(n, 15)
        )

    long_text = generate_text("copied", 6000)
    texts = [
        *map(make_example, range(1200)),
        *(long_text + ending.format(n) for n in range(400)),
    ]
    labels_df = make_df(
        spark, [(n, int(n < 1200 and n % 4 == 0)) for n in range(1600)], LABEL_SCHEMA
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    predictions = np.array(
        [model.score_text(make_example(n)) >= THRESHOLD for n in range(2000, 2800)]
    )
    assert (
        predictions[::4].mean() > 0.95
        and predictions[::4].sum() > 0.95 * predictions.sum()
    )
    assert model.score_text(long_text) < THRESHOLD and model.score_text("") < THRESHOLD


@pytest.mark.parametrize(
    "condition", ["false", "doc_id = 1", "toxic = 0 AND doc_id > 0"]
)
def test_rejects_nothing_without_toxic_examples(corpus, condition):
    docs_df, labels_df = corpus
    assert (
        fit_toxicity_model(docs_df, labels_df.filter(condition)).score_text(
            "Blockhead!"
        )
        < 0.02
    )


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.document_toxicity(spark, data_dir).filter("held_out")
    rows = scored_df.join(read_input(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives > 0.88 * sum(row.toxic for row in rows) > 50
    assert true_positives > 0.95 * sum(row.predicted for row in rows)
