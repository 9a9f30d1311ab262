"""Split a table into consecutive time ranges."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.values import utc_time


def build_period_filters(
    df: DataFrame, time_col: str, num_periods: int
) -> list[Column]:
    """Return ``num_periods`` filters, oldest period first, such that each row matches exactly one.

    The periods have roughly equal row counts, and null timestamps fall into the first. Each
    filter is a simple range predicate, so a scan can skip files outside the range.
    """
    if num_periods == 1:
        return [F.lit(True)]
    probabilities = [period / num_periods for period in range(1, num_periods)]
    quantiles = df.agg(F.percentile_approx(time_col, probabilities, 1000)).first()[
        0
    ] or [None] * len(probabilities)
    boundaries = [utc_time(quantile) for quantile in quantiles]
    timestamp = F.col(time_col)
    middle_filters = [
        (timestamp > start) & (timestamp <= end) for start, end in pairwise(boundaries)
    ]
    return [
        F.isnull(timestamp) | (timestamp <= boundaries[0]),
        *middle_filters,
        timestamp > boundaries[-1],
    ]
