"""Test language identification on held-out data and against exact kernel ridge regression."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strongroom.llm import language, queries
from strongroom.llm.language import LONGEST_GRAM, fit_language_model, ngram_presence
from strongroom.sources.inputs import read_input
from tests.llm.samples import SYLLABLES, make_edge_case_rows, generate_text
from tests.samples import make_df

LANGUAGE_SYLLABLES = {
    "aa": SYLLABLES,
    "bb": "sz cz wy prz dź ść ka".split(),
    "cc": list("霧中山川雨空海"),
}
TRAINING_EXAMPLES = [
    (lang, generate_text(n, 30, syllables))
    for lang, syllables in LANGUAGE_SYLLABLES.items()
    for n in range(8)
]
LABELLED_SCHEMA = "lang string, text string"


def grams(text):
    padded = f" {text.lower()} "
    lengths = range(1, LONGEST_GRAM + 1)
    return {padded[i : i + n] for n in lengths for i in range(len(padded) - n + 1)}


def ngram_cosine_similarity(left, right):
    return (
        len(grams(left) & grams(right)) / (len(grams(left)) * len(grams(right))) ** 0.5
    )


@pytest.fixture(scope="module")
def model(spark, with_clashes):
    ignored_rows = [
        (None, "no label"),
        ("zz", None),
        ("zz", "123"),
        *TRAINING_EXAMPLES[:1] * 50,
    ]
    return fit_language_model(
        with_clashes(make_df(spark, TRAINING_EXAMPLES + ignored_rows, LABELLED_SCHEMA))
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    texts = [text for _, text in TRAINING_EXAMPLES]
    kernel_matrix = np.array(
        [[ngram_cosine_similarity(left, right) for right in texts] for left in texts]
    )
    targets = [
        [lang == label for label in LANGUAGE_SYLLABLES] for lang, _ in TRAINING_EXAMPLES
    ]
    coefficients = np.linalg.solve(kernel_matrix + 0.01 * np.eye(len(texts)), targets)
    mixed_texts = [
        f"{generate_text(n, 20)} {generate_text(n, 3 * n, LANGUAGE_SYLLABLES['bb'])}"
        for n in (0, 1, 20)
    ]
    for text, (lang, score) in zip(mixed_texts, model.identify_texts(mixed_texts)):
        outputs = (
            [ngram_cosine_similarity(text, landmark) for landmark in texts]
            @ coefficients
        ).clip(0)
        assert lang == model.languages[outputs.argmax()]
        assert score == pytest.approx(outputs.max() / outputs.sum(), abs=0.03)


def test_chunking_preserves_ngrams_and_prediction_uses_full_text(model, monkeypatch):
    text = f"{generate_text(1, 10)} {generate_text(1, 3000, LANGUAGE_SYLLABLES['cc'])}"
    expected = ngram_presence(text)
    monkeypatch.setattr(language, "_SLAB_CHARS", 7)
    assert (ngram_presence(text) == expected).all()
    assert next(model.identify_texts([text]))[0] == "cc"


def test_model_is_independent_of_row_order(spark):
    forward_model, reversed_model = (
        fit_language_model(
            make_df(spark, rows, LABELLED_SCHEMA), texts_per_language=5, landmarks=6
        )
        for rows in (TRAINING_EXAMPLES, TRAINING_EXAMPLES[::-1])
    )
    assert np.allclose(forward_model.weights, reversed_model.weights, atol=1e-5)
    with pytest.raises(ValueError, match="too few"):
        fit_language_model(
            make_df(spark, TRAINING_EXAMPLES, LABELLED_SCHEMA), landmarks=2
        )


def test_only_texts_without_letters_are_undetermined(
    model, odd_documents, no_documents
):
    rows = odd_documents.select("text", model.identify("text")).collect()
    assert model.languages == tuple(LANGUAGE_SYLLABLES) and len(rows) == len(
        make_edge_case_rows()
    )
    for text, (lang, score) in rows:
        assert (lang != "und") == any(map(str.isalpha, text or "")) and 0 <= score <= 1
    assert no_documents.select(model.identify("text")).collect() == []


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert list(empty_model.identify_texts(["some text"])) == [("und", 0)]


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir)
    ground_truth_df = read_input(spark, sample_dir, "documents")
    held_out_df = predictions_df.filter("held_out").join(ground_truth_df, "doc_id")
    accuracy, count = held_out_df.agg(
        F.avg(F.expr("int(lang = lang_pred)")), F.count("*")
    ).first()
    assert accuracy > 0.97 and count > 200
