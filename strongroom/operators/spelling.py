"""Find pairs of strings with a Levenshtein distance of 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.relations import union_all


def find_pairs_one_edit_apart(df: DataFrame, text_col: str) -> DataFrame:
    """Return row pairs whose ``text_col`` differs by one inserted, deleted or replaced code point.

    ``df`` must be a materialized table with distinct strings. Its columns are returned with the
    suffix ``_a`` for the string that sorts first and ``_b`` for the other.

    Every single-code-point deletion of each string is hashed. For an insertion, a deletion hash
    matches the hash of another full string. For a substitution, two deletion hashes match at the
    same position. Barring hash collisions, every match is a result, so the joins scale linearly
    with the output.
    """
    keyed_df = df.withColumn("_id", F.unhex(F.md5(text_col)))
    position = F.col("_place")
    deletion_variant = F.concat(
        F.left(text_col, position - 1), F.substr(text_col, position + 1)
    )
    deletion_hashes = (
        keyed_df.filter(F.col(text_col) != "")
        .withColumn("_place", F.explode(F.sequence(F.lit(1), F.length(text_col))))
        .select("_id", "_place", F.xxhash64(deletion_variant).alias("_rest"))
    )
    full_hashes = keyed_df.select(
        F.col("_id").alias("_other"), F.xxhash64(text_col).alias("_rest")
    )
    insertions = deletion_hashes.join(full_hashes, "_rest")
    substitutions = deletion_hashes.join(
        deletion_hashes.withColumnRenamed("_id", "_other"), ["_rest", "_place"]
    )
    pairs = (
        union_all([insertions, substitutions])
        .filter(F.col("_id") != F.col("_other"))
        .select(
            F.stack(F.lit(2), "_id", "_other", "_other", "_id").alias("_id_a", "_id_b")
        )
        .distinct()
    )
    for side in "ab":
        suffixed_df = keyed_df.toDF(
            *(f"{column}_{side}" for column in keyed_df.columns)
        )
        pairs = pairs.join(suffixed_df, f"_id_{side}")
    text_a = F.col(f"{text_col}_a")
    text_b = F.col(f"{text_col}_b")
    return pairs.filter(
        (text_a < text_b) & (F.levenshtein(text_a, text_b, 1) == 1)
    ).select(*(f"{column}_{side}" for column in df.columns for side in "ab"))
