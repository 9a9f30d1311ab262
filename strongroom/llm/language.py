"""Language identification with a string kernel.

The kernel of two texts is the number of distinct character n-grams, of all lengths up to
``LONGEST_GRAM``, that both contain, normalised so that a text's kernel with itself is 1. It is
approximated from a small set of landmark texts (Nystrom method), and languages are classified
with one-vs-rest kernel ridge regression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.tasks import to_code_points, map_each_text, map_rows, map_texts
from strongroom.operators.lineage import Materialized, materialize
from strongroom.operators.ranking import first_per_key, top_n_per_key
from strongroom.operators.relations import broadcast_if_small

UNDETERMINED = "und"
LONGEST_GRAM = 4

_GRAM_BITS = 16
_GRAM_SLOTS = 1 << _GRAM_BITS
_MIXER = np.uint32(0x9E3779B1)
_SLAB_CHARS = 1 << 18
_TEXTS_PER_PRODUCT = 32

# The sample size is bounded, and each partition returns one set of normal equations to the driver.
_TRAINING_PARTITIONS = 12


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one column of ``weights`` per language over the hashed n-grams.

    A text's raw scores are (its n-grams x landmark n-grams) x coefficients. The product of the last
    two matrices is precomputed, so inference needs one matrix multiplication per batch of texts.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang`` for the full text and a ``score`` from 0 to 1.

        The score is that language's share of the positive raw scores. Ties are broken
        alphabetically. A text that is null or has no letters is labelled 'und' with score 0, as is
        every text if the model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_languages(texts: pa.Array) -> list[tuple[str, float]]:
            batches = batched(texts.to_pylist(), _TEXTS_PER_PRODUCT)
            return [
                pred
                for batch in batches
                for pred in broadcast_model.value.identify_texts(batch)
            ]

        return map_texts(text, predict_languages, "struct<lang: string, score: double>")

    def identify_texts(self, texts: Sequence[str]) -> Iterator[tuple[str, float]]:
        """Yield the predicted language and score for each text in a batch."""
        batch_scores = (
            _normalise_rows(np.stack([ngram_presence(text) for text in texts]))
            @ self.weights
        )
        for text, scores in zip(texts, batch_scores):
            if not self.languages or not any(map(str.isalpha, text)):
                yield UNDETERMINED, 0.0
                continue
            best = scores.argmax()
            clipped_scores = scores.clip(0)
            yield self.languages[best], round(
                float(clipped_scores[best] / (clipped_scores.sum() or 1)), 4
            )


def fit_language_model(
    training_df: DataFrame,
    texts_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``, using up to ``texts_per_language`` texts each.

    Full texts are sampled by hash, so the sample is deduplicated and independent of row order.
    Rows with no language or no letters are skipped, and other columns are ignored. The
    ``landmarks`` are split evenly across the languages, with at least one per language.
    """
    sample_df = _sample_examples(training_df, texts_per_language)
    language_rows = (
        sample_df.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(landmarks + 1)
        .collect()
    )
    languages = tuple(row.lang for row in language_rows)
    if len(languages) > landmarks:
        raise ValueError(f"{landmarks} landmarks are too few to give each language one")
    if not languages:
        return LanguageModel((), np.zeros((_GRAM_SLOTS, 0), np.float32))

    landmark_keys_df = top_n_per_key(
        sample_df.drop("grams"), ["lang"], ["lot"], landmarks // len(languages)
    )
    landmark_grams = [
        row.grams
        for row in sorted(sample_df.join(landmark_keys_df, ["lang", "lot"]).collect())
    ]
    broadcast_landmarks = training_df.sparkSession.sparkContext.broadcast(
        landmark_grams
    )
    features_df = sample_df.select("lang", "grams").repartition(_TRAINING_PARTITIONS)
    sums_df = map_rows(
        features_df,
        partial(_normal_equations, broadcast_landmarks, languages),
        "sums binary",
    )
    equations = sum(np.frombuffer(row.sums) for row in sums_df.collect()).reshape(
        len(landmark_grams), -1
    )

    basis = _unpack_and_normalise_rows(landmark_grams)
    kernel_products, target_products = np.hsplit(equations, [len(landmark_grams)])
    coefficients = np.linalg.lstsq(
        kernel_products + ridge * (basis @ basis.T), target_products
    )[0]
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def ngram_presence(text: str) -> np.ndarray:
    """Return a boolean vector of the hashed n-grams in the lower-cased, space-padded text."""
    presence = np.zeros(_GRAM_SLOTS, bool)
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _SLAB_CHARS):
        code_points = to_code_points(
            padded[start : start + _SLAB_CHARS + LONGEST_GRAM - 1]
        )
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(LONGEST_GRAM):
            hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[offset:]) * _MIXER
            presence[hashes >> (32 - _GRAM_BITS)] = True
    return presence


def _sample_examples(training_df: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample texts per language and return ``lang``, ``lot`` (text hash) and bit-packed ``grams``.

    Each language has a fixed number of hash buckets, and the smallest hash in each is selected.
    This is a plain aggregation, so it shuffles no text and no task processes an entire language.
    """
    text_hash = F.xxhash64("text").alias("lot")
    labelled_df = training_df.select(
        F.col("lang").cast("string"), "text", text_hash
    ).dropna()
    sampled_keys = Materialized(
        labelled_df.filter(F.col("text").rlike(r"\p{L}"))
        .groupBy("lang", F.pmod("lot", F.lit(texts_per_language)))
        .agg(F.min("lot").alias("lot"))
        .select("lang", "lot")
    )
    sampled_df = labelled_df.join(broadcast_if_small(sampled_keys), ["lang", "lot"])
    deduplicated_df = first_per_key(sampled_df, ["lang", "lot"], ["text"])
    grams = map_each_text(
        "text", lambda text: np.packbits(ngram_presence(text)).tobytes(), "binary"
    )
    return materialize(deduplicated_df.select("lang", "lot", grams.alias("grams")))


def _normal_equations(
    landmarks: Broadcast, languages: tuple[str, ...], rows: Iterator[tuple]
) -> Iterator[tuple[bytes]]:
    """Yield [K'K | K'Y] for a partition, with K the text-landmark kernels and Y the one-hot labels."""
    basis = _unpack_and_normalise_rows(landmarks.value)
    sums = np.zeros((len(basis), len(basis) + len(languages)))
    for batch in batched(rows, _TEXTS_PER_PRODUCT):
        labels, packed_grams = zip(*batch)
        kernels = (_unpack_and_normalise_rows(packed_grams) @ basis.T).astype(
            np.float64
        )
        targets = [[label == language for language in languages] for label in labels]
        sums += kernels.T @ np.hstack([kernels, targets])
    yield (sums.tobytes(),)


def _unpack_and_normalise_rows(packed_grams: Sequence[bytes]) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(b"".join(packed_grams), np.uint8))
    return _normalise_rows(bits.reshape(len(packed_grams), _GRAM_SLOTS))


def _normalise_rows(presence: np.ndarray) -> np.ndarray:
    scales = np.array([np.count_nonzero(row) ** -0.5 for row in presence], np.float32)
    return presence * scales[:, None]
