"""Tests for batch and streaming ingestion: overwrites, upserts, corrupt input and crash recovery.

All archives here, including the corrupt ones, are synthetic test data.
"""

import json

import pytest

from tests import builders as make
from tests.builders import at, get_file_mtimes
from tests.compare import assert_same_rows
from waferlytics.functions.hours import HourRange
from waferlytics.operators import partitioning, sensors, traces
from waferlytics.plans.ingest import Fab, IngestJob, report_malformed_responses
from waferlytics.sources import archives
from waferlytics.sources.tables import SCHEMAS
from waferlytics.streaming.archives import ingest_stream, upsert_archives
from waferlytics.streaming.runner import Schedule, read_inbox

RUNS = {
    jid: make.run(jid, at(hour))
    for jid, hour in {"a": 1.2, "b": 1.99, "c": 2.5}.items()
}


@pytest.fixture
def fab(spark):
    nodes = [make.node("t", None, "tool", "T1"), make.node("c", "t", "chamber", "PM1")]
    groups = [
        make.sensor_group("Process", "RF Vpp", "Gap@"),
        make.sensor_group("OES", "Line 1"),
    ]
    return Fab(
        make.table(spark, "equipment_nodes", nodes),
        make.make_df(spark, SCHEMAS["sensor_responses"], [("c", json.dumps(groups))]),
        make.table(spark, "process_runs", RUNS.values()),
    )


def make_export(export_id, sensor_set="process", **values_by_run):
    """Build an archive with one trace per named run and one tick per value."""
    members = [
        (
            make.trace_name(RUNS[jid]),
            make.trace_csv(
                "Step,RF Vpp,Line 1,Gap@",
                *[f"1,{value},{-value},9" for value in values],
            ),
        )
        for jid, values in values_by_run.items()
    ]
    return make.archive(export_id, make.zip_members(*members), sensor_set)


def make_archives_df(spark, *exports):
    return make.table(spark, "trace_archives", exports)


def read_stored_ticks(job):
    return job.ticks.read().selectExpr("jid", "hour", "readings[0]")


def test_rerun_overwrites_only_requested_hour_partitions(spark, fab, lake):
    job = IngestJob(fab, lake)
    archives_df = make_archives_df(
        spark, make_export(1, a=[1, 1], b=[2], c=[3]), make.archive(2, b"not a zip")
    )
    assert job.run(archives_df) == [at(1), at(2)]
    assert_same_rows(
        read_stored_ticks(job),
        [("a", "01", 1.0)] * 2 + [("b", "01", 2.0), ("c", "02", 3.0)],
    )
    manifests_df = job.manifests.read().select("hour", "jids", "sensor_list")
    assert_same_rows(
        manifests_df, [("01", ["a", "b"], ["rf_vpp"]), ("02", ["c"], ["rf_vpp"])]
    )
    assert_same_rows(spark.read.parquet(str(job.skipped)).select("export_id"), [(2,)])

    other_partition = job.ticks.root / "year=2025/month=03/day=30/hour=02"
    mtimes_before = get_file_mtimes(other_partition)
    job.run(make_archives_df(spark, make_export(3, a=[4], c=[5])), HourRange.of(at(1)))
    assert_same_rows(read_stored_ticks(job), [("a", "01", 4.0), ("c", "02", 3.0)])
    assert mtimes_before and get_file_mtimes(other_partition) == mtimes_before

    job.run(make_archives_df(spark), HourRange.of(at(0), at(1)))
    assert_same_rows(read_stored_ticks(job), [("c", "02", 3.0)])


def test_oes_ticks_use_separate_store_and_reuse_sensor_catalog(spark, fab, lake):
    archives_df = make_archives_df(
        spark, make_export(1, a=[1]), make_export(2, "oes", a=[2])
    )
    IngestJob(fab, lake).run(archives_df)
    mtimes_before = get_file_mtimes(lake.root)

    fab_without_responses = Fab(fab.nodes, fab.responses.limit(0), fab.runs)
    oes_job = IngestJob(fab_without_responses, lake, sensors.OES_SENSORS)
    oes_job.run(archives_df)
    assert_same_rows(
        oes_job.ticks.read().select("sensors", "readings"), [(["line_1"], [-2.0])]
    )
    assert mtimes_before.items() <= get_file_mtimes(lake.root).items()


def test_stream_keeps_latest_export_regardless_of_arrival_order(
    spark, fab, lake, tmp_path
):
    job = IngestJob(fab, lake)

    def land_and_ingest(name, *exports):
        make.write(tmp_path / "inbox" / name, "trace_archives", exports)
        stream_df = read_inbox(
            spark, str(tmp_path / "inbox"), SCHEMAS["trace_archives"]
        )
        ingest_stream(
            stream_df, job, Schedule(str(tmp_path / "progress"))
        ).awaitTermination()

    land_and_ingest("first", make_export(5, a=[1, 2], b=[3], c=[4]))
    land_and_ingest(
        "second",
        make_export(7, a=[5], c=[]),
        make_export(4, b=[6]),
        make.archive(9, None),
    )
    land_and_ingest("third", make_export(6, c=[7]))
    assert_same_rows(read_stored_ticks(job), [("a", "01", 5.0), ("b", "01", 3.0)])
    manifests_df = job.manifests.read().select("hour", "jids", "sensor_list")
    assert_same_rows(
        manifests_df, [("01", ["a", "b"], ["rf_vpp"]), ("02", ["c"], ["rf_vpp"])]
    )


def test_upsert_is_idempotent_after_crash_before_recording_exports(
    spark, fab, lake, monkeypatch
):
    job = IngestJob(fab, lake)
    archives_df = make_archives_df(spark, make_export(1, a=[1], c=[2]))
    with monkeypatch.context() as patch, pytest.raises(make.SimulatedCrash):
        patch.setattr(job.exports, "append", make.crash)
        upsert_archives(job, archives_df)
    upsert_archives(job, archives_df)
    assert_same_rows(read_stored_ticks(job), [("a", "01", 1.0), ("c", "02", 2.0)])


def test_retry_after_crash_during_overwrite_preserves_other_traces(
    spark, fab, lake, monkeypatch
):
    job = IngestJob(fab, lake)
    correction_df = make_archives_df(spark, make_export(2, a=[5]))
    upsert_archives(job, make_archives_df(spark, make_export(1, a=[1], b=[2])))

    def truncate_partitions_and_crash(rows, hours, replace=job.ticks.replace):
        replace(rows.limit(0), hours)
        make.crash()

    with monkeypatch.context() as patch, pytest.raises(make.SimulatedCrash):
        patch.setattr(job.ticks, "replace", truncate_partitions_and_crash)
        upsert_archives(job, correction_df)
    assert read_stored_ticks(job).isEmpty()
    upsert_archives(job, correction_df)
    assert_same_rows(read_stored_ticks(job), [("a", "01", 5.0), ("b", "01", 2.0)])


def test_hourly_batches_match_single_batch(spark, fab, lake):
    job = IngestJob(fab, lake)
    archives_df = make_archives_df(
        spark,
        make_export(1, a=[1], c=[3]),
        make_export(4, a=[2]),
        make.archive(2, b"no zip"),
    )
    assert job.run(archives_df, hours_per_batch=1) == [at(1), at(2)]
    assert_same_rows(read_stored_ticks(job), [("a", "01", 2.0), ("c", "02", 3.0)])
    assert_same_rows(spark.read.parquet(str(job.skipped)).select("export_id"), [(2,)])


def test_reads_zip_folder_with_trace_spanning_multiple_blocks(spark, tmp_path):
    num_lines = archives.BLOCK_CHARACTERS // 4
    long_trace = make.trace_csv(
        "Sequence,x", *(f"{n},0.5\r\n" for n in range(1, num_lines + 1))
    )
    (tmp_path / "tool").mkdir()
    (tmp_path / "tool" / "job_10.zip").write_bytes(
        make.zip_members(("tickdata_a.csv", long_trace))
    )
    (tmp_path / "job_9.zip").write_bytes(
        make.zip_members(("tickdata_a.csv", make.trace_csv("x", "1")))
    )
    (tmp_path / "cut off.zip").write_bytes(
        make.zip_members(("tickdata_a.csv", ""))[:40]
    )

    blocks_df = archives.read_trace_blocks(
        archives.read_archive_folder(spark, str(tmp_path), "oes")
    )
    assert archives.corrupt_archives(blocks_df).count() == 1
    assert blocks_df.filter("export_id = 10").count() > 2
    lines_df = traces.parse_trace_lines(
        traces.repartition_long_traces(traces.keep_latest_copies(blocks_df))
    )
    summary_df = lines_df.selectExpr(
        "count(*)", "count_if(line_no = seq_no)", "min(export_id)"
    )
    assert_same_rows(summary_df, [(num_lines, num_lines, 10)])


def test_parses_only_group_arrays_and_reports_all_malformed_responses(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(partitioning, "METADATA_ROWS", 3)
    valid = {
        "empty": " [] ",
        "bare": "[{}]",
        "nulls": '[{"label": null, "member": [{}]}]',
    }
    malformed = {
        "object": '{"label": "A"}',
        "text after": "[{}]}",
        "two arrays": "[{}] []",
        "number": "[1]",
        "null group": "[{}, null]",
        "null member": '[{"member": [null]}]',
        "member object": '[{"member": {}}]',
        "text flag": '[{"isHSM": "no"}]',
        "single quotes": "[{'label': 'A'}]",
        "null": "null",
        "blank": "",
    }
    responses_df = make.make_df(
        spark, SCHEMAS["sensor_responses"], (valid | malformed).items()
    )
    assert_same_rows(
        report_malformed_responses(responses_df, folder / "report"), zip(malformed)
    )
    assert_same_rows(
        sensors.parse_sensor_groups(responses_df),
        [("bare", 0, "", None, [], []), ("nulls", 0, "", None, [None], [None])],
    )
