"""Tests for vault storage size and audit shuffle size. All keys are synthetic."""

from pathlib import Path

from strongroom.functions.keys import pack_key, unpack_key
from strongroom.vault.catalog import ORDER_VAULT
from strongroom.vault.loader import Vault, with_load_timestamp
from tests.comparing import assert_same_rows, measure_shuffle_bytes
from tests.samples import make_df


def test_key_storage_and_audit_shuffle_use_fewer_bytes_than_hex_strings(
    spark, warehouse
):
    num_rows = 20_000
    orders_df = spark.range(num_rows).selectExpr("id AS o_orderkey", "id AS o_custkey")
    vault = Vault(warehouse, ORDER_VAULT.only("link_order_customer"))
    vault.load({"orders": with_load_timestamp(orders_df)})
    stored_bytes = sum(
        file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet")
    )
    assert stored_bytes < 3 * 24 * num_rows
    assert measure_shuffle_bytes(spark, vault.violations().collect) < 24 * num_rows


def test_pack_key_round_trips_hashes_and_similar_strings_without_collisions(spark):
    digest = "6a" * 16
    keys = [
        digest,
        digest.upper(),
        digest + "\n",
        digest[1:],
        "j" * 16,
        "7",
        "07",
        "🛸",
        "",
        None,
    ]
    packed_df = make_df(spark, zip(keys), "key string").select(
        pack_key("key").alias("key")
    )
    assert_same_rows(packed_df.distinct().select(unpack_key("key")), zip(keys))
