"""Models that impute missing source values and cluster locations.

Location and episode cardinality grows with the data, so per-value statistics stay in DataFrames
and are joined. Only a few coefficients or centroids are ever collected to the driver.

Both predictors hold out labelled characters whose id is divisible by five. These are returned
along with the unlabelled characters, so accuracy can be evaluated from any result.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.keys import UNKNOWN, name_key
from strongroom.functions.values import split_list
from strongroom.history.runs import get_latest_states
from strongroom.operators.kmeans import refine_clusters
from strongroom.operators.lineage import Materialized, materialize
from strongroom.operators.ranking import with_row_index
from strongroom.operators.relations import skew_safe_join
from strongroom.schemas import ALIVE, DEAD

HOLDOUT_MODULUS = 5

_FEATURE_COLUMNS = ("type", "gender", "origin_name", "location_name")
_NUM_FOLDS = 10

# Pseudo-count that smooths a feature value's death rate towards the overall rate.
_RATE_PRIOR = 10
# Pseudo-count of counterexamples, which lowers the confidence of low-support rules.
_RULE_PRIOR = 2


def predict_death_probabilities(snapshots: DataFrame) -> DataFrame:
    """Predict ``p_dead`` for characters that are held out or are neither 'Alive' nor 'Dead'.

    Species, type, gender, location and episode are target-encoded with their training death rates,
    and a logistic regression is fitted on the encoded features. Training rows use out-of-fold
    encoding, since target leakage would otherwise make the model overfit to rare values.
    """
    status = F.col("status")
    label = F.when(status.isin(ALIVE, DEAD), (status == DEAD).cast("int"))
    features = {
        name: F.array(name_key(name)) for name in ("species", *_FEATURE_COLUMNS)
    }
    features["episode"] = split_list("episode")
    examples = Materialized(
        _build_examples(
            get_latest_states(snapshots, "status", *features), label, features
        ),
        rate=F.avg("label"),
        trained=F.count("label"),
    )
    base_rate = examples.aggregates["rate"]
    if base_rate in (None, 0, 1):
        return _select_predictions(
            examples.rows,
            F.lit(0.5 if base_rate is None else base_rate).alias("p_dead"),
        )

    encoded_df = materialize(
        _log_odds_by_feature(examples.rows, list(features), base_rate)
    )
    train_df = encoded_df.filter(F.isnotnull("label"))
    reg_param = 1 / examples.aggregates["trained"]
    model = LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-4).fit(
        train_df.select("label", array_to_vector(F.array(*features)).alias("features"))
    )
    margin = sum(
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return _select_predictions(
        encoded_df, (1 / (1 + F.exp(-margin - model.intercept))).alias("p_dead")
    )


def _log_odds_by_feature(
    examples: DataFrame, feature_names: list[str], base_rate: float
) -> DataFrame:
    """Encode each feature as the mean log odds ratio of its values against the base rate."""
    fold = F.when(F.isnotnull("label"), F.pmod(F.xxhash64("character_id"), _NUM_FOLDS))
    feature_values = _explode_feature_values(examples).withColumn("fold", fold)
    key_cols = ["trait", "value"]
    value_window = Window.partitionBy(*key_cols)
    dead_count, labelled_count = (
        F.sum(name).over(value_window) - F.col(name) for name in ("dead", "known")
    )
    smoothed = (dead_count + _RATE_PRIOR * base_rate) / (labelled_count + _RATE_PRIOR)
    scores = (
        feature_values.groupBy(*key_cols, "fold")
        .agg(
            F.count_if(F.col("label") == 1).alias("dead"),
            F.count("label").alias("known"),
        )
        .select(
            *key_cols,
            "fold",
            F.log(smoothed / (1 - smoothed) * (1 - base_rate) / base_rate).alias(
                "score"
            )
        )
    )
    means = [
        F.avg(F.when(F.col("trait") == name, F.col("score"))) for name in feature_names
    ]
    return (
        skew_safe_join(feature_values, scores, [*key_cols, "fold"])
        .groupBy("character_id", "is_holdout", "label")
        .agg(
            *[
                F.zeroifnull(mean).alias(name)
                for name, mean in zip(feature_names, means)
            ]
        )
    )


def species_suggestions(snapshots: DataFrame) -> DataFrame:
    """Return ``predicted_species`` for characters that are held out or have an unknown species.

    Each type, gender and location value yields a rule that predicts its most frequent species in
    the training set, with that species' smoothed share as the confidence. The matching rule with
    the highest confidence is used. A fallback rule matches every character, so there is always a
    prediction unless the training set is empty.
    """
    label = F.nullif(name_key("species"), F.lit(UNKNOWN))
    features = {name: F.array(name_key(name)) for name in _FEATURE_COLUMNS}
    latest_df = get_latest_states(snapshots, "species", *features)
    examples = materialize(
        _build_examples(latest_df, label, {**features, "everybody": F.lit([""])})
    )
    feature_values = _explode_feature_values(examples)
    key_cols = ["trait", "value"]
    rules = (
        feature_values.filter(F.isnotnull("label"))
        .groupBy(*key_cols, "label")
        .count()
        .groupBy(*key_cols)
        .agg(
            F.min(F.struct(-F.col("count"), "label"))["label"].alias("species"),
            (F.max("count") / (F.sum("count") + _RULE_PRIOR)).alias("confidence"),
        )
    )
    return (
        skew_safe_join(
            feature_values.filter(F.isnull("label")), rules, key_cols, "left"
        )
        .groupBy("character_id", "is_holdout")
        .agg(
            F.max(F.struct("confidence", "species"))["species"].alias(
                "predicted_species"
            )
        )
    )


def _build_examples(
    latest_df: DataFrame, label: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Build one example per character with its feature values. Holdout labels are set to null."""
    is_holdout = label.isNotNull() & (F.pmod("character_id", HOLDOUT_MODULUS) == 0)
    return latest_df.select(
        "character_id",
        is_holdout.alias("is_holdout"),
        F.when(~is_holdout, label).alias("label"),
        F.map_from_arrays(F.lit(list(features)), F.array(*features.values())).alias(
            "traits"
        ),
    )


def _explode_feature_values(examples: DataFrame) -> DataFrame:
    exploded_df = examples.select("*", F.explode("traits").alias("trait", "values"))
    return exploded_df.withColumn("value", F.explode("values")).drop("traits", "values")


def _select_predictions(examples: DataFrame, prediction: Column) -> DataFrame:
    return examples.filter(F.isnull("label")).select(
        "character_id", "is_holdout", prediction
    )


def segment_locations(staging: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster known locations by their shares of living, dead and non-native residents.

    K-means is initialized from equal-frequency buckets of the dead share, so the result is
    deterministic and never worse than that baseline bucketing.
    """
    location_key = name_key("location_name")
    conditions = {
        "alive_share": F.col("status") == ALIVE,
        "dead_share": F.col("status") == DEAD,
        "incomer_share": name_key("origin_name") != location_key,
    }
    shares = Materialized(
        staging.groupBy(location_key.alias("location_key"))
        .agg(
            *[
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .filter(F.col("location_key") != UNKNOWN)
    )
    bucket_size, remainder = divmod(shares.count, num_clusters)
    bucket_starts = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_clusters)
    ]
    bucket = sum(
        ((F.col("cluster") >= start).cast("int") for start in bucket_starts), F.lit(0)
    )
    indexed_df = with_row_index(shares.rows, ["dead_share", "location_key"], "cluster")
    return refine_clusters(
        indexed_df.withColumn("cluster", bucket), list(conditions), "cluster"
    )
