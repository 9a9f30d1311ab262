"""Database-style constraint checks, run for all tables in a single aggregation.

Every row owns keys in its own table and references keys in hubs. After grouping by table and key,
a key with several owners violates uniqueness and a key with none violates a foreign key. Each row
yields several such key records (tagged by the ``claim`` column), so they are encoded as small
integers and packed keys to reduce shuffle size.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import pack_key, unpack_key
from strongroom.functions.values import any_of, quoted
from strongroom.operators.relations import skew_safe_join, union_with_label, union_all
from strongroom.vault.model import LOAD_TIMESTAMP, VaultModel, VaultTable

NOT_NULL = "not_null"
LENGTH = "length"
UNIQUE_KEY = "unique_key"
UNIQUE_BUSINESS_KEY = "unique_business_key"
FOREIGN_KEY = "foreign_key"

# Ordered by precedence: a key's highest claim code determines which violation is reported.
_STORED, _POINTS, _HOLDS, _TOO_LONG, _HAS_NULL = range(5)
_CLAIM = ("table_number", "is_business_key", "key", "version", "claim")

_RULE = f"""
    CASE WHEN max(claim) = {_STORED} THEN NULL
         WHEN max(claim) = {_HAS_NULL} THEN '{NOT_NULL}'
         WHEN max(claim) = {_TOO_LONG} THEN '{LENGTH}'
         WHEN count_if(claim <> {_POINTS}) > 1
             THEN if(is_business_key, '{UNIQUE_BUSINESS_KEY}', '{UNIQUE_KEY}')
         WHEN count_if(claim <> {_POINTS}) = 0 THEN '{FOREIGN_KEY}' END AS rule"""


class StoredKeys(NamedTuple):
    """Existing rows whose key ``columns`` new rows may reference or duplicate."""

    table: VaultTable
    columns: Sequence[str]
    rows: DataFrame


class IntegrityError(ValueError):
    """Raised when a load would violate a vault constraint. Nothing was published."""

    def __init__(self, violation_counts: Mapping[tuple[str, str], int]):
        self.broken = dict(violation_counts)
        messages = [
            f"{table}: {count} x {rule}"
            for (table, rule), count in sorted(violation_counts.items())
        ]
        super().__init__("; ".join(messages))


def violations(
    model: VaultModel, rows: Mapping[str, DataFrame], trusted: Sequence[StoredKeys] = ()
) -> DataFrame:
    """Return the ``table_name``, ``key`` and first violated ``rule`` of every invalid key.

    ``rows`` maps table names to the rows to validate. A foreign key violation is reported under the
    hub that is missing the key. References are skipped only if their hub is in neither the model
    nor ``trusted``.
    """
    table_names = sorted(
        {*model.names, *(stored_keys.table.name for stored_keys in trusted)}
    )
    owned_key_dfs = [
        _build_owned_key_rows(model.table(name), df, table_names)
        for name, df in rows.items()
    ]
    for table, columns, stored_df in trusted:
        key_exprs = [
            [*_key_expressions(table, column, table_names), str(_STORED)]
            for column in columns
        ]
        owned_key_dfs.append(stored_df.selectExpr(_unpivot_keys_sql(key_exprs)))
    keys_df = _union_and_pack_keys(owned_key_dfs)
    if foreign_key_dfs := list(_build_foreign_key_rows(model, rows, table_names)):
        keys_df = keys_df.union(_union_and_pack_keys(foreign_key_dfs).distinct())
    # Only foreign keys repeat. Map-side aggregation of owned keys would combine nothing and spill.
    checked_df = (
        keys_df.repartition(*_CLAIM[:-1]).groupBy(*_CLAIM[:-1]).agg(F.expr(_RULE))
    )
    return checked_df.filter("rule IS NOT NULL").select(
        F.get(F.lit(table_names), "table_number").alias("table_name"),
        unpack_key("key").alias("key"),
        "rule",
    )


def enforce_integrity(
    model: VaultModel, rows: Mapping[str, DataFrame], trusted: Sequence[StoredKeys] = ()
) -> None:
    """Raise ``IntegrityError``, with a count per table and rule, if there is any violation."""
    violations_df = violations(model, rows, trusted)
    # orderBy().first() scans all partitions in a single pass, with no additional shuffle.
    if violations_df.orderBy("rule").first():
        counts = violations_df.groupBy("table_name", "rule").count().collect()
        raise IntegrityError({(table, rule): count for table, rule, count in counts})


def find_duplicate_business_keys(
    model: VaultModel, table_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each ``business_key`` that is duplicated within a hub, along with its ``hash_keys``.

    These come from a writer that uses a different hashing scheme, so the hash keys remain unique.
    """
    keys_df = union_with_label(
        {
            table.name: table_dfs[table.name].select(
                F.col(column).cast("string").alias("business_key"),
                F.col(table.hash_column).alias("hash_key"),
            )
            for table in model.tables
            for column in table.unique_columns
        }
    )
    key_cols = ["table_name", "business_key"]
    duplicates_df = skew_safe_join(
        keys_df,
        keys_df.groupBy(*key_cols).count().filter("count > 1"),
        key_cols,
        "left_semi",
    )
    hash_keys = F.array_join(F.sort_array(F.collect_list("hash_key")), ",")
    return duplicates_df.groupBy(*key_cols).agg(
        F.count("*").alias("row_count"), hash_keys.alias("hash_keys")
    )


def _key_expressions(
    table: VaultTable, column: str, table_names: Sequence[str]
) -> list[str]:
    """Build the SQL expressions for a key in ``column``, encoding the table as its ``table_names`` index."""
    version = (
        LOAD_TIMESTAMP if LOAD_TIMESTAMP in table.primary_key else "NULL::timestamp_ntz"
    )
    table_index = table_names.index(table.name)
    is_business_key = column in table.unique_columns
    return [
        str(table_index),
        str(is_business_key),
        f"string({quoted(column)})",
        version,
    ]


def _build_owned_key_rows(
    table: VaultTable, rows: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    has_null = F.expr(
        " OR ".join(f"{quoted(name)} IS NULL" for name in table.required_columns)
    )
    too_long = any_of(limit.exceeded() for limit in table.stored_limits)
    row_status = F.when(has_null, _HAS_NULL).when(too_long, _TOO_LONG).otherwise(_HOLDS)
    key_exprs = [
        [*_key_expressions(table, table.hash_column, table_names), "_own_claim"],
        *(
            [*_key_expressions(table, column, table_names), str(_HOLDS)]
            for column in table.unique_columns
        ),
    ]
    return rows.withColumn("_own_claim", row_status).selectExpr(
        _unpivot_keys_sql(key_exprs)
    )


def _build_foreign_key_rows(
    model: VaultModel, rows: Mapping[str, DataFrame], table_names: Sequence[str]
) -> Iterator[DataFrame]:
    for name, df in rows.items():
        foreign_keys = [
            fk for fk in model.table(name).foreign_keys if fk.hub.name in table_names
        ]
        if key_exprs := [
            [*_key_expressions(fk.hub, fk.hash_column, table_names), str(_POINTS)]
            for fk in foreign_keys
        ]:
            yield df.selectExpr(_unpivot_keys_sql(key_exprs))


def _union_and_pack_keys(key_dfs: Sequence[DataFrame]) -> DataFrame:
    return union_all(key_dfs).withColumn("key", pack_key("key"))


def _unpivot_keys_sql(key_exprs: Sequence[Sequence[str]]) -> str:
    """Build the ``stack`` expression that unpivots a row into one row per key."""
    return f"stack({len(key_exprs)}, {', '.join(map(', '.join, key_exprs))}) AS ({', '.join(_CLAIM)})"
