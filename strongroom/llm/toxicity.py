"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a small vector of latent factors. Every pair of terms in a text
adds the dot product of their factors to the logit. This captures interactions that a linear model
cannot, such as an insult and a mention of a group scoring higher together than separately.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.tasks import map_each_text, text_or_empty
from strongroom.operators.lineage import materialize

THRESHOLD = 0.3

# Training sample limits: the number of texts, and the sum of their distinct-term counts.
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_TERMS = 8_000_000

# Terms in at least this many examples get factors, even if they are not predictive on their own.
MIN_TERM_EXAMPLES = 5

# The most frequent terms indicate text length and language, so they always count as informative.
FREQUENT_TERMS = 200

# Critical value of the likelihood-ratio test at p = 0.001.
_SIGNIFICANT = 10.83

_FULL_PACE_TERMS = 50
_STEM_LENGTHS = (4, 6)
_WORD = re.compile(r"\w+")
_TERM = np.dtype("<u4")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for Adam on the logistic loss, with L1 on weights and L2 on factors.

    Each step drops a ``term_dropout`` fraction of a text's terms. Without dropout, insults that
    usually co-occur share their weight, and a text containing only one of them goes undetected.
    Terms in a significant interaction use ``pair_penalty`` instead of ``factor_penalty``.
    """

    factors: int = 8
    steps: int = 1500
    batch_size: int = 128
    learning_rate: float = 0.05
    weight_penalty: float = 0.2
    factor_penalty: float = 4.0
    pair_penalty: float = 1.0
    term_dropout: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted hashed ``terms``, each with a weight and a row of ``factors``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic.

        Null or empty text is scored from the bias alone.
        """
        return map_each_text(text, self.score_text, "double")

    def score_text(self, text: str) -> float:
        """Score a single text."""
        return self.score_terms(hashed_terms(text))

    def score_terms(self, hashes: np.ndarray) -> float:
        """Score a single text from its hashed terms."""
        indices = _lookup_term_indices(self.terms, hashes)
        factors = self.factors[indices]
        interactions = (np.square(factors.sum(0)).sum() - np.square(factors).sum()) / 2
        return float(_sigmoid(self.bias + self.weights[indices].sum() + interactions))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_terms: int = MAX_EXAMPLE_TERMS,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from the full ``text`` of a bounded sample.

    The sample is drawn by hashed ``doc_id``. Rows with no id or label are ignored, and a document
    with multiple labels is toxic if any of them is true. Identical texts are deduplicated before
    sampling and labelled toxic if at least half of their documents are. With no training examples,
    every text scores close to 0.
    """
    key_cols = ["doc_id", "digest"]
    sample_order = [F.xxhash64("doc_id"), *key_cols]
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    rows = documents.select(
        "doc_id", "text", F.sha2(text_or_empty("text"), 256).alias("digest")
    )
    by_digest = (
        rows.select(*key_cols).distinct().join(doc_labels, "doc_id").groupBy("digest")
    )
    deduped = by_digest.agg(
        F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).alias("toxic")
    )
    labelled = rows.join(
        F.broadcast(deduped.orderBy(*sample_order).limit(max_examples)), key_cols
    )
    terms = map_each_text("text", lambda text: hashed_terms(text).tobytes(), "binary")
    hashed = materialize(
        labelled.select(*key_cols, "toxic", terms.alias("terms")).distinct()
    )

    # The unpartitioned window sorts at most max_examples narrow rows in a single task.
    sizes = hashed.select(*key_cols, (F.length("terms") / _TERM.itemsize).alias("size"))
    cumulative = sizes.select(
        *key_cols, F.sum("size").over(Window.orderBy(*sample_order)).alias("total")
    )
    within_limit = F.broadcast(cumulative.filter(F.col("total") <= max_example_terms))
    sample = sorted(hashed.join(within_limit, key_cols, "left_semi").collect())
    texts = [np.frombuffer(row.terms, _TERM) for row in sample]
    return fit_terms(texts, np.array([row.toxic for row in sample], bool), training)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents whose ``text`` scores below ``threshold``, preserving all columns."""
    return documents.filter(model.score("text") < threshold)


def hashed_terms(text: str) -> np.ndarray:
    """Return the sorted hashes of the text's distinct case-folded words and their prefix stems."""
    words = set(_WORD.findall(text.casefold()))
    terms = words.union(
        [f"{word[:n]}-" for n in _STEM_LENGTHS for word in words if len(word) > n]
    )
    return np.sort(np.fromiter(map(crc32, map(str.encode, terms)), _TERM, len(terms)))


def fit_terms(
    texts: Sequence[np.ndarray], toxic: np.ndarray, training: TrainingConfig
) -> ToxicityModel:
    """Fit the factorization machine to texts represented as hashed terms.

    Regularizing all terms equally would overfit, so penalties are lower for terms that predict
    the label, either on their own or in an interaction with another term.
    """
    if toxic.all() or not toxic.any():
        return _fit(texts, toxic, training, *np.empty((3, 0), _TERM))
    terms, doc_freqs = np.unique(np.concatenate(texts), return_counts=True)
    informative = terms[
        _association_scores(texts, toxic, terms, doc_freqs) >= _SIGNIFICANT
    ]
    informative = np.union1d(
        informative, terms[np.argsort(-doc_freqs, stable=True)[:FREQUENT_TERMS]]
    )
    linear_model = _fit(
        texts,
        toxic,
        replace(training, factors=0),
        informative,
        informative,
        informative,
    )
    if not training.factors:
        return linear_model
    terms = np.union1d(terms[doc_freqs >= MIN_TERM_EXAMPLES], informative)
    interacting = _select_interaction_terms(
        texts, toxic, terms, np.array(list(map(linear_model.score_terms, texts)))
    )
    return _fit(
        texts, toxic, training, terms, np.union1d(informative, interacting), interacting
    )


def _fit(
    texts: Sequence[np.ndarray],
    toxic: np.ndarray,
    training: TrainingConfig,
    terms: np.ndarray,
    informative: np.ndarray,
    interacting: np.ndarray,
) -> ToxicityModel:
    rng = np.random.default_rng(training.seed)
    # Row 0 holds the linear weights. The last column is the bias, a term present in every text.
    parameters = rng.normal(0, 0.02, (1 + training.factors, len(terms) + 1)).astype(
        np.float32
    )
    parameters[0] = parameters[:, -1] = 0
    parameters[0, -1] = np.log((toxic.sum() + 0.01) / ((~toxic).sum() + 1))
    if len(terms):
        term_indices = [_lookup_term_indices(terms, text) for text in texts]
        is_informative, is_interacting = (
            np.append(np.isin(terms, subset), True)
            for subset in (informative, interacting)
        )
        # Gradient noise grows with the square root of a term's count, so scale penalties to match.
        counts = np.bincount(np.concatenate(term_indices), minlength=len(terms) + 1)
        noise, max_noise = (
            np.sqrt(n * toxic.var()) / len(texts) for n in (counts, len(texts))
        )
        l1 = (
            np.where(is_informative, training.weight_penalty, np.sqrt(_SIGNIFICANT))
            * noise
        )
        l2 = np.where(
            is_interacting,
            training.pair_penalty * noise,
            training.factor_penalty * max_noise,
        )
        step_scales = np.maximum(
            _factor_step_scales(term_indices, counts), is_interacting
        )
        _run_adam(
            parameters,
            np.float32([l1, l2]),
            step_scales,
            term_indices,
            toxic,
            training,
            rng,
        )
    fitted = parameters.T.astype(np.float64, order="C")
    return ToxicityModel(terms, fitted[-1, 0], fitted[:-1, 0], fitted[:-1, 1:])


def _association_scores(
    texts: Sequence[np.ndarray],
    toxic: np.ndarray,
    terms: np.ndarray,
    doc_freqs: np.ndarray,
) -> np.ndarray:
    """Compute the likelihood-ratio (G-test) statistic between each term and the label."""
    toxic_terms = np.sort(
        np.concatenate([text for text, label in zip(texts, toxic) if label])
    )
    toxic_freqs = np.bincount(np.searchsorted(terms, toxic_terms), minlength=len(terms))
    with_term = _log_likelihood(toxic_freqs, doc_freqs)
    without_term = _log_likelihood(toxic.sum() - toxic_freqs, len(toxic) - doc_freqs)
    return 2 * (with_term + without_term - _log_likelihood(toxic.sum(), len(toxic)))


def _select_interaction_terms(
    texts: Sequence[np.ndarray],
    toxic: np.ndarray,
    terms: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Return the terms of every pair whose texts have a significant residual under ``scores``.

    The test uses Bernstein's inequality, with a multiple-comparison correction for checking each
    term against every other term.
    """
    threshold = _SIGNIFICANT + 2 * np.log1p(len(terms))
    residuals = toxic - scores
    variances = scores * (1 - scores)
    # A significant pair needs a residual sum of threshold / 3, so prune terms that cannot reach it.
    residual_bounds = np.zeros((2, len(terms)))
    for text, residual in zip(texts, residuals):
        residual_bounds[int(residual > 0), _lookup_term_indices(terms, text)] += abs(
            residual
        )
    terms = terms[residual_bounds.max(0) >= threshold / 3]
    term_indices = [
        _lookup_term_indices(terms, text).astype(np.int32) for text in texts
    ]
    sizes = np.array(list(map(len, term_indices)))
    flat_indices = np.concatenate(term_indices)
    postings = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[
        flat_indices.argsort(stable=True)
    ]
    is_interacting = np.zeros(len(terms), bool)
    for term, examples in enumerate(
        np.split(postings, np.bincount(flat_indices).cumsum())[:-1]
    ):
        cooccurring = np.concatenate(
            [term_indices[example] for example in examples], dtype=np.intp
        )
        residual, variance = (
            np.bincount(cooccurring, np.repeat(values[examples], sizes[examples]))
            for values in (residuals, variances)
        )
        residual[term] = 0
        is_interacting[term] = (
            np.square(residual) > threshold * (variance + np.abs(residual) / 3)
        ).any()
    return terms[is_interacting]


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    pos, neg, total = (
        n * np.log(np.maximum(n, 1)) for n in (successes, trials - successes, trials)
    )
    return pos + neg - total


def _factor_step_scales(texts: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
    """Return the step-size multiplier for each term's factors, lower for terms in longer texts."""
    sizes = list(map(len, texts))
    size_sums = np.bincount(np.concatenate(texts), np.repeat(sizes, sizes), len(counts))
    return np.minimum(_FULL_PACE_TERMS * counts / np.maximum(size_sums, 1), 1).astype(
        np.float32
    )


def _run_adam(
    parameters: np.ndarray,
    penalties: np.ndarray,
    step_scales: np.ndarray,
    texts: list[np.ndarray],
    toxic: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    l1, l2 = penalties
    parameters[1:] *= step_scales
    bias_index = np.array([parameters.shape[1] - 1])
    epochs = ceil(training.steps * training.batch_size / len(texts))
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
    state = parameters, np.zeros_like(parameters), np.zeros_like(parameters)
    for step, batch in enumerate(
        np.resize(order, (training.steps, training.batch_size)), 1
    ):
        # Warm up with only the linear weights, so that interactions fit just the residual.
        trainable, moment1, moment2 = (
            rows if step > training.steps // 3 else rows[:1] for rows in state
        )
        indices = np.concatenate(
            [part for example in batch for part in (texts[example], bias_index)]
        )
        keep_mask = (rng.random(len(indices)) >= training.term_dropout) | (
            indices == bias_index
        )
        indices = indices[keep_mask]
        sizes = np.diff(np.flatnonzero(indices == bias_index), prepend=-1)
        gradient = _gradient(trainable, indices, sizes, toxic[batch])
        moment1 += 0.1 * (gradient - moment1)
        moment2 += (np.square(gradient) - moment2) / min(step, 100)
        learning_rate = training.learning_rate * (1 - (step - 1) / training.steps)
        step_sizes = learning_rate / (np.sqrt(moment2) + 1e-3)
        step_sizes[0, :-1] /= _step_damping(
            step_sizes[:1] * moment1[:1], indices, sizes
        )[:-1]
        step_sizes[1:] *= step_scales
        trainable -= step_sizes * moment1
        weights, factors = trainable[0], trainable[1:]
        shrinkage = l1 * step_sizes[0]
        weights -= weights.clip(-shrinkage, shrinkage)
        factors /= 1 + l2 * step_sizes[1:]
        factors[:, -1] = 0
        # Flush tiny values to zero before they become subnormal, which makes arithmetic far slower.
        if step % 10 == 0:
            for values in (trainable, moment1):
                values *= np.abs(values) > 1e-12


def _gradient(
    parameters: np.ndarray, indices: np.ndarray, sizes: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the logistic loss for a mini-batch.

    The sum of pairwise products is computed as (square of the sum - sum of squares) / 2.
    """
    n_columns = parameters.shape[1]
    factors = parameters[1:]
    sums = _sum_per_text(parameters, indices, sizes).astype(np.float64)
    (squares,) = _sum_per_text(np.square(factors).sum(0, keepdims=True), indices, sizes)
    interactions = (np.square(sums[1:]).sum(0) - squares) / 2
    errors = (_sigmoid(sums[0] + interactions) - toxic) / len(toxic)
    sums[0] = 1
    term_grads = (np.repeat(grad, sizes) for grad in errors * sums)
    gradient = np.array(
        [np.bincount(indices, grad, n_columns) for grad in term_grads], np.float32
    )
    gradient[1:] -= gradient[0] * factors
    return gradient


def _step_damping(
    updates: np.ndarray, indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each term's damping divisor: the largest logit change among its texts, at least 1.

    Without damping, thousands of co-occurring terms would each take a full step and overshoot.
    """
    (logit_deltas,), damping = np.abs(
        _sum_per_text(updates, indices, sizes)
    ), np.ones_like(updates[0])
    np.maximum.at(damping, indices, np.repeat(logit_deltas, sizes))
    return damping


def _sum_per_text(
    rows: np.ndarray, indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum each row per text. ``indices`` holds the concatenated column indices of all texts."""
    starts = sizes.cumsum() - sizes
    return np.array([np.add.reduceat(row.take(indices), starts) for row in rows])


def _lookup_term_indices(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of ``hashes`` in the sorted ``terms``, skipping unknown hashes."""
    if not len(terms):
        return np.empty(0, np.intp)
    positions = np.searchsorted(terms, hashes)
    return positions[terms.take(positions, mode="clip") == hashes]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
