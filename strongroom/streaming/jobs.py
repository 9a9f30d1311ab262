"""Streaming job definitions.

``writer`` takes a streaming DataFrame and returns a ``DataStreamWriter``, to which the caller
adds a checkpoint location and a trigger. ``result`` reads the output written so far.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from strongroom.functions.keys import hash_key
from strongroom.functions.values import is_distinct_from
from strongroom.history.residence import moves, sightings
from strongroom.history.runs import get_latest_states
from strongroom.ingest.flatten import flatten_pages
from strongroom.ingest.pages import deduplicate_landed_pages
from strongroom.marts.definitions import species_survival
from strongroom.operators.lineage import Materialized, materialize
from strongroom.operators.ranking import first_per_key
from strongroom.operators.relations import broadcast_if_small, skew_safe_join, union_all
from strongroom.quality.fingerprints import HASHDIFF_COLUMNS, staging_hashdiff
from strongroom.quality.preflight import key_columns
from strongroom.sources.api import RetryPolicy
from strongroom.sources.keyed import KeyedTable
from strongroom.sources.warehouse import (
    MART_LAYER,
    QUARANTINE_LAYER,
    STAGING_LAYER,
    VAULT_LAYER,
    Warehouse,
)
from strongroom.streaming.sinks import MicroBatch, for_each_batch, build_upsert_writer
from strongroom.vault.catalog import CHARACTER, CHARACTER_VAULT, build_character_sources
from strongroom.vault.loader import Vault
from strongroom.vault.model import HASHDIFF, LOAD_TIMESTAMP
from strongroom.vault.offer import Offer
from strongroom.vault.satellites import Satellite

TOO_MANY_REQUESTS = 429


class StreamJob(ABC):
    """Base class for jobs that load warehouse tables from a stream with the given ``columns``."""

    columns: Sequence[str]

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's stored output."""


class PagesToStaging(StreamJob):
    """Flattens landed pages into an append-only staging table, deduplicated by ``landing_id``."""

    columns = ("landing_id", "body")

    def __init__(self, warehouse: Warehouse):
        self.staging = warehouse.table(STAGING_LAYER, "landed_characters")
        self.rejects = warehouse.table(QUARANTINE_LAYER, "landed_characters")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            deduplicate_landed_pages(stream_df.select(*self.columns)), self._write
        )

    def result(self) -> DataFrame:
        return self.staging.read()

    def _write(self, batch: MicroBatch) -> None:
        flattened = flatten_pages(batch.rows)
        self.rejects.append(flattened.rejects, batch.label)
        self.staging.append(flattened.rows, batch.label)
        flattened.discard()


class VaultKeys(StreamJob):
    """Loads hubs and links from snapshot rows. Each key keeps its first-seen load timestamp.

    Satellites need complete runs to select a version, so they are left to the batch load.
    """

    columns = ("record_seq", "load_ts", *key_columns(CHARACTER_VAULT, "characters"))

    def __init__(self, warehouse: Warehouse):
        table_names = [
            table.name
            for table in CHARACTER_VAULT.tables
            if not isinstance(table, Satellite)
        ]
        self.vault = Vault(warehouse, CHARACTER_VAULT.only(*table_names))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df.select(*self.columns), self._write)

    def result(self) -> DataFrame:
        return self.vault.keys(LOAD_TIMESTAMP)

    def _write(self, batch: MicroBatch) -> None:
        # Each value produces at most one row or reject for its hub and one for its link.
        max_rows = 2 * len(self.columns) * batch.count
        candidates = Offer.of(
            self.vault.model, build_character_sources(batch.rows)
        ).bounded(max_rows)
        self.vault.prepare(candidates).publish()


class CharacterVersions(StreamJob):
    """Tracks the first run, last run and number of runs in which each version was seen."""

    columns = ("id", "load_ts", *HASHDIFF_COLUMNS)

    def __init__(self, warehouse: Warehouse):
        table = warehouse.table(VAULT_LAYER, "character_version_tracking")
        self.versions = KeyedTable(table, (CHARACTER.hash_column, HASHDIFF))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Each set is bounded by the number of runs and is partially aggregated before the shuffle.
        versions_df = (
            stream_df.filter(F.isnotnull("id"))
            .groupBy("id", staging_hashdiff())
            .agg(F.collect_set("load_ts").alias("runs"))
            .select(
                hash_key(CHARACTER.entity, "id").alias(CHARACTER.hash_column),
                HASHDIFF,
                F.array_min("runs").alias("first_load_ts"),
                F.array_max("runs").alias("last_load_ts"),
                F.size("runs").cast("long").alias("runs_seen"),
            )
        )
        return build_upsert_writer(versions_df, self.versions)

    def result(self) -> DataFrame:
        return self.versions.read()


class LiveSurvival(StreamJob):
    """Incrementally maintains the survival mart from the latest row for each character.

    Each batch first writes the old and new values of updated characters to a change log. Both the
    mart and the latest-state table are derived from that log entry, so they recover consistently
    if a failure interrupts either write.
    """

    columns = ("id", "load_ts", "record_seq", "species", "status")

    def __init__(self, warehouse: Warehouse):
        self.log = warehouse.table(STAGING_LAYER, "status_changes")
        self.latest = KeyedTable(
            warehouse.table(STAGING_LAYER, "latest_status"), ("character_id",)
        )
        self.mart = warehouse.table(MART_LAYER, "live_species_survival")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df.select(*self.columns), self._write)

    def result(self) -> DataFrame:
        return self.mart.read()

    def _write(self, batch: MicroBatch) -> None:
        changes_df = self._advances(batch.rows)
        label = batch.label
        self.log.append(changes_df, label)
        logged_changes_df = self.log.read_labelled(label, changes_df.schema)

        added_df = species_survival(logged_changes_df.select("new.*"))
        retracted_df = species_survival(
            logged_changes_df.filter(F.isnotnull("old")).select("old.*")
        )
        count_columns = added_df.columns[1:]
        count_dfs = [
            added_df,
            retracted_df.withColumns({name: -F.col(name) for name in count_columns}),
        ]
        if self.mart.exists():
            count_dfs.append(self.mart.read(added_df.schema))
        totals_df = (
            union_all(count_dfs)
            .groupBy("species")
            .agg(*[F.sum(c).alias(c) for c in count_columns])
        )
        self.mart.replace(totals_df.filter(F.col("total_cnt") > 0), label)
        self.latest.upsert(
            logged_changes_df.select("character_id", F.col("new").alias("state")), label
        )

    def _advances(self, batch_df: DataFrame) -> DataFrame:
        state = F.struct("load_ts", "record_seq", "species", "status")
        latest_df = get_latest_states(batch_df, "species", "status").select(
            "character_id", state.alias("new")
        )
        if not self.latest.table.exists():
            return latest_df.withColumn(
                "old", F.lit(None).cast(latest_df.schema["new"].dataType)
            )
        stored_df = self.latest.read(
            only=batch_df.select(F.col("id").alias("character_id"))
        )
        joined_df = latest_df.join(
            stored_df.withColumnRenamed("state", "old"), "character_id", "left"
        )
        return joined_df.filter(F.isnull("old") | (F.col("new") > F.col("old")))


class LocationMoves(StreamJob):
    """Detects moves between locations and corrects earlier results when late data arrives.

    In-order rows are compared only with the character's last sighting. The full history is
    reprocessed only for characters with late-arriving rows.
    """

    columns = ("id", "load_ts", "record_seq", "location_name")

    def __init__(self, warehouse: Warehouse):
        self.sightings = warehouse.table(STAGING_LAYER, "sightings")
        self.last = KeyedTable(
            warehouse.table(STAGING_LAYER, "last_sightings"), ("character_id",)
        )
        table = warehouse.table(MART_LAYER, "location_moves")
        self.moves = KeyedTable(table, ("record_seq", "character_id"))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df.select(*self.columns), self._write)

    def result(self) -> DataFrame:
        return self.moves.read()

    def _write(self, batch: MicroBatch) -> None:
        keys = ["character_id"]
        sort_key = F.struct("load_ts", "record_seq")
        incoming_df = sightings(batch.rows)
        self.sightings.append(incoming_df, batch.label)
        incoming_df = self.sightings.read_labelled(batch.label, incoming_df.schema)
        # The last-sightings table is updated last, so a retried batch sees its pre-batch state.
        last_seen_df = incoming_df.limit(0)
        if self.last.table.exists():
            last_seen_df = materialize(self.last.read(only=incoming_df.select(*keys)))
        earliest_df = incoming_df.groupBy(*keys).agg(F.min(sort_key).alias("earliest"))
        late_keys = Materialized(
            last_seen_df.join(earliest_df, keys)
            .filter(F.col("earliest") <= sort_key)
            .select(*keys)
        )

        recent_df = incoming_df.unionByName(last_seen_df)
        moves_df = moves(
            skew_safe_join(recent_df, broadcast_if_small(late_keys), keys, "left_anti")
        )
        if late_keys.count:
            moves_df = moves_df.unionByName(
                self._corrections(late_keys, incoming_df.schema)
            )
        self.moves.upsert(moves_df, batch.label, deleted=F.isnull("from_key"))
        self.last.upsert(first_per_key(recent_df, keys, [sort_key.desc()]), batch.label)

    def _corrections(self, late_keys: Materialized, schema: StructType) -> DataFrame:
        sightings_df = self.sightings.read(schema)
        join_keys = list(self.moves.keys)
        history_df = skew_safe_join(
            sightings_df, broadcast_if_small(late_keys), ["character_id"], "left_semi"
        )
        stored_moves_df = self.moves.read(only=late_keys.rows).select(
            *join_keys, F.col("from_key").alias("was")
        )
        joined_df = moves(history_df.distinct()).join(
            stored_moves_df, join_keys, "full"
        )
        return joined_df.filter(is_distinct_from("from_key", "was")).drop("was")


class FetchHealth(StreamJob):
    """Aggregates API requests, failures, throttling and latency in hourly tumbling windows."""

    columns = ("requested_at", "http_status", "elapsed_ms")

    def __init__(self, warehouse: Warehouse, policy: RetryPolicy = RetryPolicy()):
        self.hours = KeyedTable(
            warehouse.table(MART_LAYER, "fetch_health"), ("window_start",)
        )
        self.policy = policy

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        hourly_df = stream_df.groupBy(
            F.window("requested_at", "1 hour").start.alias("window_start")
        ).agg(
            F.count("*").alias("requests"),
            F.count_if(~self.policy.is_success()).alias("failures"),
            F.count_if(F.col("http_status") == TOO_MANY_REQUESTS).alias("throttled"),
            F.avg("elapsed_ms").alias("mean_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
        return build_upsert_writer(hourly_df, self.hours)

    def result(self) -> DataFrame:
        return self.hours.read()
