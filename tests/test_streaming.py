"""Test streaming jobs with late-arriving rows, replayed batches and failures between writes."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strongroom.sources.inputs import read_snapshots
from strongroom.sources.warehouse import PendingWrite
from strongroom.streaming import jobs, queries
from strongroom.vault.catalog import CHARACTER_VAULT, build_character_sources
from strongroom.vault.loader import build_scratch_vault
from tests.comparing import assert_same_rows
from tests.samples import LOAD_TS_BY_DAY, character, landed, page, record, snapshots


class StreamFeeder:
    """Feed batches to a streaming job through a file source, using an availableNow trigger."""

    def __init__(self, job, folder):
        self.job = job
        self.inbox = str(folder / "inbox")
        self.progress = str(folder / "progress")

    def deliver(self, df):
        df.write.parquet(self.inbox, mode="append")
        self.stream = df.sparkSession.readStream.schema(df.schema).parquet(self.inbox)

    def run(self):
        writer = self.job.writer(self.stream).option(
            "checkpointLocation", self.progress
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def run_crashing_after_each_write(self, monkeypatch):
        """Crash after each write, restart until the batch succeeds, and return the crash count."""
        original_publish = PendingWrite.publish

        def publish_and_crash(pending_write):
            original_publish(pending_write)
            raise OSError("power cut")

        monkeypatch.setattr(PendingWrite, "publish", publish_and_crash)
        for crash_count in range(10):
            try:
                self.run()
                return crash_count
            except StreamingQueryException as exc:
                assert "power cut" in str(exc)
        pytest.fail("the job keeps repeating a write")


@pytest.fixture
def out_of_order(spark):
    """Return two batches: runs 1 and 3, then the late run 2 with a duplicate of run 1."""
    history_df = snapshots(
        spark,
        [character(1), character(2, species="Moss")],
        [
            character(1, location_name="Spire"),
            character(2, species=None, status="Dead"),
        ],
        [character(1, location_name=" SPIRE", status="Dead")],
    )
    return history_df.filter(~F.col("record_seq").isin(2, 3)), history_df.filter(
        "record_seq < 4"
    )


def run_out_of_order(job, batches, tmp_path, monkeypatch):
    feeder = StreamFeeder(job, tmp_path)
    feeder.deliver(batches[0])
    feeder.run()
    initial_rows = job.result().collect()
    feeder.deliver(batches[1])
    assert feeder.run_crashing_after_each_write(monkeypatch) > 0
    return initial_rows, job.result()


def test_late_row_corrects_location_move(
    warehouse, out_of_order, tmp_path, monkeypatch
):
    job = jobs.LocationMoves(warehouse)
    initial_rows, final_df = run_out_of_order(job, out_of_order, tmp_path, monkeypatch)
    assert_same_rows(initial_rows, [(4, 1, LOAD_TS_BY_DAY[3], "terra", "spire")])
    assert_same_rows(final_df, [(2, 1, LOAD_TS_BY_DAY[2], "terra", "spire")])


def test_species_survival_ignores_stale_rows(
    warehouse, out_of_order, tmp_path, monkeypatch
):
    job = jobs.LiveSurvival(warehouse)
    initial_rows, final_df = run_out_of_order(job, out_of_order, tmp_path, monkeypatch)
    assert_same_rows(initial_rows, [("Human", 0, 1, 0, 1), ("Moss", 1, 0, 0, 1)])
    assert_same_rows(final_df, [("Human", 0, 1, 0, 1), (None, 0, 1, 0, 1)])


def test_character_versions_count_each_run_once(
    warehouse, out_of_order, tmp_path, monkeypatch
):
    job = jobs.CharacterVersions(warehouse)
    _, final_df = run_out_of_order(job, out_of_order, tmp_path, monkeypatch)
    assert_same_rows(
        final_df.select("first_load_ts", "last_load_ts", "runs_seen"),
        [
            (LOAD_TS_BY_DAY[1], LOAD_TS_BY_DAY[2], 2),
            *((LOAD_TS_BY_DAY[day], LOAD_TS_BY_DAY[day], 1) for day in (1, 2, 3)),
        ],
    )


def test_pages_are_staged_exactly_once_across_restarts(
    spark, warehouse, tmp_path, monkeypatch
):
    # The second page is deliberately truncated to make it invalid JSON.
    pages_df = landed(
        spark, page("p2", record(1)), page("p3")[:9], page(None, record(3))
    )
    job = jobs.PagesToStaging(warehouse)
    _, final_df = run_out_of_order(
        job, [pages_df.filter("landing_id < 3"), pages_df], tmp_path, monkeypatch
    )
    assert_same_rows(
        final_df.select("landing_id", "position", "id"), [(1, 1, 1), (3, 1, 3)]
    )
    assert_same_rows(
        job.rejects.read().select("landing_id", "reason"), [(2, "not_json")]
    )


def test_streamed_hub_and_link_keys_match_batch_load(spark, odd_dir):
    streamed_rows = queries.stream_vault_hubs_and_links(spark, odd_dir).collect()
    batch_vault = build_scratch_vault(
        CHARACTER_VAULT, build_character_sources(read_snapshots(spark, odd_dir))
    )
    keys_df = batch_vault.keys("load_timestamp").filter(
        ~F.col("table_name").startswith("satellite")
    )
    first_seen = {(table, key): load_ts for table, key, load_ts in keys_df.collect()}
    assert_same_rows([row[:2] for row in streamed_rows], first_seen)
    for table, key, load_ts in streamed_rows:
        assert load_ts in LOAD_TS_BY_DAY.values() and load_ts >= first_seen[table, key]
