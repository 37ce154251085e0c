"""Tests that streaming results match batch results despite out-of-order input and restarts."""

import pyarrow.parquet as pq
import pytest

from tests.builders import write
from tests.compare import assert_matches_sql
from tests.messy_fab import MessyFabGenerator
from waferlytics.functions.hours import HOUR_PARTITIONS
from waferlytics.queries.sql import load_statement
from waferlytics.sources.hourly import NoDataError
from waferlytics.sources.tables import read_table
from waferlytics.streaming.runner import Schedule, SnapshotStore, read_inbox
from waferlytics.streaming.runs import get_run_list_store, track_hourly_runs
from waferlytics.streaming.ticks import track_live_sensors
from waferlytics.streaming.wafers import track_three_level_fits


@pytest.fixture(scope="module")
def messy_dir(spark, tmp_path_factory):
    return MessyFabGenerator(tmp_path_factory.mktemp("messy"), seed=3).write()


@pytest.fixture
def feed(spark, messy_dir, tmp_path):
    """Return a function that streams a table in two interleaved micro-batches.

    The first batch's commit log is deleted to simulate a crash, so it is replayed on restart.
    """

    def stream_table(table_name, start_query):
        table = pq.read_table(f"{messy_dir}/{table_name}.parquet")
        schema = read_table(spark, messy_dir, table_name).schema
        input_dir = tmp_path / "inbox"
        checkpoint_dir = tmp_path / "progress"
        input_dir.mkdir()
        for batch_id in (0, 1):
            pq.write_table(
                table.take(list(range(batch_id, len(table), 2))),
                input_dir / f"{batch_id}.parquet",
            )
            start_query(
                read_inbox(spark, str(input_dir), schema), Schedule(str(checkpoint_dir))
            ).awaitTermination()
            if batch_id == 0:
                for commit_file in (checkpoint_dir / "commits").iterdir():
                    commit_file.unlink()

    return stream_table


def test_hourly_runs_match_batch(spark, feed, folder, messy_dir):
    nodes_df = read_table(spark, messy_dir, "equipment_nodes")
    store = get_run_list_store(folder / "runs")
    feed(
        "process_runs",
        lambda runs_df, schedule: track_hourly_runs(runs_df, nodes_df, store, schedule),
    )
    run_lists_df = store.read().drop(*HOUR_PARTITIONS)
    assert_matches_sql(run_lists_df, load_statement("runs_per_chamber_hour"), messy_dir)


def test_live_sensors_match_batch(feed, folder, messy_dir):
    store = SnapshotStore(folder / "sensors")
    with pytest.raises(NoDataError):
        store.latest()
    feed(
        "landed_ticks",
        lambda ticks_df, schedule: track_live_sensors(ticks_df, store, schedule),
    )
    assert_matches_sql(store.latest(), load_statement("sensor_liveness"), messy_dir)


def test_three_level_fits_match_batch(feed, folder, messy_dir):
    store = SnapshotStore(folder / "fits")
    feed(
        "wafer_params",
        lambda wafers_df, schedule: track_three_level_fits(wafers_df, store, schedule),
    )
    assert_matches_sql(store.latest(), load_statement("three_level_fit"), messy_dir)


def test_micro_batch_writes_summaries_only_for_affected_lots(spark, folder, tmp_path):
    schema = "carrier_id string, response double, step_a double"
    store = SnapshotStore(folder / "fits")
    for batch_id, lots in enumerate(("ABC", "B")):
        wafers = [dict(carrier_id=lot, response=1.0, step_a=2.0) for lot in lots]
        write(tmp_path / "inbox" / f"{batch_id}.parquet", schema, wafers)
        stream_df = read_inbox(spark, str(tmp_path / "inbox"), schema)
        track_three_level_fits(
            stream_df, store, Schedule(str(folder / "state"))
        ).awaitTermination()
    second_batch_df = spark.read.parquet(
        str(store.root / "_summaries" / f"batch={1:012d}")
    )
    assert [row.lot for row in second_batch_df.collect()] == ["B"]
    assert store.latest().filter("level = 'wafer'").first().n == 4
