"""Predicates and conversions for raw staging values."""

import operator
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.functions.keys import as_column

LIST_SEPARATOR = ","

_ISO_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}\.[0-9]{3}Z\z"
)


def quoted(identifier: str) -> str:
    """Quote an identifier for Spark SQL, escaping any backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Check null-safe inequality: two nulls are equal, and null differs from any value."""
    return ~as_column(left).eqNullSafe(as_column(right))


def is_missing(value: Column | str, *placeholders: str) -> Column:
    """Return true for null or an exact placeholder match, without trimming or case folding."""
    return F.isnull(value) | as_column(value).isin(*placeholders)


def join_list(items: Column | str) -> Column:
    """Join an array into a comma-separated string: '' if it is empty and null if it is null."""
    return F.array_join(items, LIST_SEPARATOR)


def split_list(text: Column | str) -> Column:
    """Split comma-separated text into distinct, trimmed, non-empty items. Null yields ``[]``."""
    items = F.split(F.coalesce(text, F.lit("")), LIST_SEPARATOR)
    return F.array_distinct(
        F.array_remove(F.transform(items, lambda item: F.trim(item)), "")
    )


def iso_month(text: Column | str) -> Column:
    """``YYYY-MM`` of text like ``2024-01-27T08:07:21.228Z``; null unless it is a real instant."""
    is_valid_date = F.substring(text, 1, 10).try_cast("date").isNotNull()
    return F.when(
        as_column(text).rlike(_ISO_TIMESTAMP_PATTERN) & is_valid_date,
        F.substring(text, 1, 7),
    )


def utc_time(moment: datetime | None = None) -> Column:
    """Return a UTC ``timestamp_ntz`` literal, now by default. A naive ``moment`` is read as UTC."""
    return F.lit(_format_utc_timestamp(moment or datetime.now(timezone.utc))).cast(
        "timestamp_ntz"
    )


def _format_utc_timestamp(moment: datetime) -> str:
    """Format as a UTC string, since Spark would shift a datetime literal by the local time zone."""
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return moment.isoformat()
