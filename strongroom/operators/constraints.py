"""Integrity checks. Parquet enforces no constraints, so each check returns the violations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.values import any_of, quoted


@dataclass(frozen=True)
class LengthLimit:
    """A maximum length constraint on a string column.

    Trailing spaces never count, because they can be truncated without data loss. Leading spaces
    count unless the value is ``trimmed`` before it is stored.
    """

    column: str
    max_length: int
    trimmed: bool = False

    def length(self) -> Column:
        """Return the length to check against the limit, in code points."""
        return F.expr(self._length)

    def exceeded(self) -> Column:
        """Return a predicate that is true if the value is too long, and false for null."""
        # The byte length is known without scanning the string and rules out nearly every row.
        may_exceed = (
            f"ifnull(octet_length({quoted(self.column)}), 0) > {self.max_length}"
        )
        return F.expr(f"{may_exceed} AND {self._length} > {self.max_length}")

    @property
    def _length(self) -> str:
        return f"length({'trim' if self.trimmed else 'rtrim'}({quoted(self.column)}))"


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return key_counts.filter(F.col("row_count") > 1)


def find_null_values(
    df: DataFrame, required_columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and ``column_name`` for each null in a required column."""
    null_column_names = F.array(
        *[F.when(F.isnull(column), column) for column in required_columns]
    )
    return df.filter(any_of(F.isnull(column) for column in required_columns)).select(
        *keep, F.explode(F.array_compact(null_column_names)).alias("column_name")
    )


def find_length_violations(
    df: DataFrame, limits: Sequence[LengthLimit], keep: Sequence[Column | str]
) -> DataFrame:
    """Return ``keep``, ``column_name``, ``max_length`` and ``actual_length`` for each violation."""
    length_structs = [
        F.struct(
            F.lit(limit.column).alias("column_name"),
            F.lit(limit.max_length).alias("max_length"),
            limit.length().alias("actual_length"),
        )
        for limit in limits
    ]
    return (
        df.filter(any_of(limit.exceeded() for limit in limits))
        .select(*keep, F.inline(F.array(*length_structs)))
        .filter(F.col("actual_length") > F.col("max_length"))
    )


def find_orphan_keys(
    child_df: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the foreign keys that have no matching parent row, with their ``orphan_rows`` count.

    Child rows are aggregated before the join, so a hot key does not skew it.
    """
    key_counts = child_df.groupBy(*keep, *keys).agg(F.count("*").alias("orphan_rows"))
    return key_counts.join(parent_df, list(keys), "left_anti").select(
        *key_counts.columns
    )
