"""Tests that per-hour cost, measured in rows actually scanned, stays flat as history grows."""

import json

from tests import builders as make
from tests.builders import at
from tests.compare import assert_same_rows, executed_rows
from tests.test_conform import LABELS, make_conform_job
from waferlytics.functions.hours import HourRange
from waferlytics.plans.conform import plan_merge
from waferlytics.plans.ingest import Fab, IngestJob
from waferlytics.sources import catalog_store
from waferlytics.sources.archives import read_archive_folder
from waferlytics.sources.lake import DataLake
from waferlytics.sources.tables import SCHEMAS, read_table


def write_hourly_partitions(root, table_name, rows, time_col):
    for row in rows:
        partition_dir = (
            root
            / f"{table_name}.parquet"
            / f"{row[time_col]:year=%Y/month=%m/day=%d/hour=%H}"
        )
        make.write(partition_dir / "part.parquet", table_name, [row] * 5)


def count_scanned_rows(plan_nodes, column):
    """Sum the output rows of the file scans whose leading columns include `column`."""
    return sum(
        count
        for text, count in plan_nodes
        if text.startswith("FileScan") and column in text
    )


def test_conforming_one_hour_scans_same_row_count_with_tenfold_history(spark, tmp_path):
    scanned_counts = []
    for history_hours in (3, 30):
        root = tmp_path / str(history_hours)
        ticks = [
            make.tick(f"run {hour}", hour, {"Gap": 1.0})
            for hour in range(history_hours)
        ]
        write_hourly_partitions(root, "landed_ticks", ticks, "batch_hour")
        job = make_conform_job(DataLake(spark, root / "lake"))
        landed_df = read_table(spark, str(root), "landed_ticks")
        with executed_rows(spark) as plan_nodes:
            job.run_hour(landed_df, at(1))
        scanned_counts.append(count_scanned_rows(plan_nodes, "jid#"))
    # The hour's five ticks are scanned three times: to list runs, to summarize and to route them.
    assert scanned_counts == [3 * 5, 3 * 5]


def test_multi_batch_backfill_scans_unpartitioned_ticks_at_most_twice(
    spark, lake, tmp_path
):
    ticks = [
        make.tick(f"run {hour}", hour, None, system_recipe=None)
        for hour in range(1_000)
    ]
    make.write(tmp_path / "landed_ticks.parquet", "landed_ticks", ticks)
    landed_df = read_table(spark, str(tmp_path), "landed_ticks")
    with executed_rows(spark) as plan_nodes:
        make_conform_job(lake).run(
            landed_df, HourRange(at(0), at(1)), hours_per_batch=1
        )
    assert count_scanned_rows(plan_nodes, "jid#") <= 2 * len(ticks) + 4


def test_ingesting_one_hour_reads_only_matching_and_new_archives(spark, lake, tmp_path):
    runs = [make.run(f"r{hour}", at(hour)) for hour in range(31)]
    write_hourly_partitions(tmp_path, "process_runs", runs, "start_time")
    nodes = [make.node("t", None, "tool", "T1"), make.node("c", "t", "chamber", "PM1")]
    response_json = json.dumps([make.sensor_group("", "x")])
    responses_df = make.make_df(
        spark, SCHEMAS["sensor_responses"], [("c", response_json)]
    )
    runs_df = read_table(spark, str(tmp_path), "process_runs")
    job = IngestJob(
        Fab(make.table(spark, "equipment_nodes", nodes), responses_df, runs_df), lake
    )

    def land_and_ingest(hours):
        for hour in hours:
            content = make.zip_members(
                (make.trace_name(runs[hour]), make.trace_csv("x", str(hour)))
            )
            (tmp_path / "zips" / f"job_{hour}.zip").write_bytes(content)
        archives_df = read_archive_folder(spark, str(tmp_path / "zips"), "process")
        with executed_rows(spark) as plan_nodes:
            job.run(archives_df, HourRange.of(at(hours[-1])))
        return count_scanned_rows(plan_nodes, "content#"), count_scanned_rows(
            plan_nodes, "jid#"
        )

    (tmp_path / "zips").mkdir()
    assert land_and_ingest(range(30)) == (30 + 1, 5)
    assert land_and_ingest([30]) == (1 + 1, 5)
    assert_same_rows(
        job.ticks.read().select("jid", "readings"), [("r29", [29.0]), ("r30", [30.0])]
    )


def test_types_are_computed_per_change_not_per_hour(spark, lake):
    hours = range(300)
    chamber_hours = [(hour, name) for hour in hours for name in ("T1/PM1", "T1/PM2")]
    ticks = [
        make.tick(f"{name} {hour}", hour, None, name) for hour, name in chamber_hours
    ]
    manifests = [
        make.manifest(name, hour, ["a" if hour < 200 else "b"])
        for hour, name in chamber_hours
    ]
    inputs = zip(
        ("landed_ticks", "sensor_manifests", "catalog_labels"),
        (ticks, manifests, LABELS),
    )
    input_dfs = [make.table(spark, name, rows) for name, rows in inputs]
    merge = plan_merge(lake.catalog, *input_dfs, [at(hour) for hour in hours])
    assert (merge._memberships.count(), merge._type_periods.count()) == (5, 6)
    layout_counts_df = (
        merge.layouts.filter("type_name LIKE '%std%'").groupBy("sensor_list").count()
    )
    assert_same_rows(layout_counts_df, [(["a"], 200), (["b"], 100)])
    assert_same_rows(merge.type_structure.select("updated_at"), [(at(299),)] * 2)


def test_compaction_limits_directory_count_and_commit_file_size(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(catalog_store, "TIER_VERSIONS", 3)
    store = catalog_store.CatalogStore(folder, ["deliveries"])
    for day in range(13):
        hours = [at(24 * day + hour) for hour in range(24)]
        deliveries_df = make.make_df(
            spark, catalog_store.TABLES["deliveries"], [(h, "r") for h in hours]
        )
        store.commit({"deliveries": deliveries_df}, hours)
    assert store.merged_hours() == {at(hour) for hour in range(312)}
    assert_same_rows(store.read("deliveries"), [(at(hour), "r") for hour in range(312)])
    assert (
        len({file.rpartition("/")[0] for file in store.read("deliveries").inputFiles()})
        == 3
    )
    assert len((folder / "_commits" / f"{13:09d}.json").read_text()) < 300
