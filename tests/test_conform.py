"""Tests for the conform job: batch sizes, replays, crash recovery and cleaned store contents."""

import pytest

from tests import builders as make
from tests.builders import NAN, at, get_file_mtimes
from tests.compare import assert_same_rows, rows_of
from waferlytics.functions.hours import HourRange
from waferlytics.plans.conform import ConformJob, cleaned_ticks
from waferlytics.plans.recovery import recover_unrouted, read_recovered_ticks
from waferlytics.sources import catalog_store
from waferlytics.sources.catalog_store import TABLES
from waferlytics.sources.files import Location
from waferlytics.sources.hourly import NoDataError
from waferlytics.sources.lake import DataLake
from waferlytics.sources.tables import SCHEMAS
from waferlytics.streaming.runner import Schedule, read_inbox
from waferlytics.streaming.ticks import conform_stream

TICKS = [
    make.tick("a", 0, [("RF Vpp", NAN), ("RF-Vpp", 1.0), ("Unlisted", 2.0)]),
    make.tick("b", 0, {"Hour": 3.0}, "T1/PM2", step_no=2),
    make.tick("a", 1, {"Gap": 4.0}, step_no=3, carrier_id="changed"),
    *[make.tick("c", 1, {"Hour": 5.0}, "T1/PM2")] * 2,
    make.tick("d", 3, None),
    make.tick("e", 3, {"Hour": 6.0}, "T1/PM2"),
    make.tick("f", 3, {"Gap": 7.0}, system_recipe=None),
]
MANIFESTS = [
    make.manifest("T1/PM1", 0, ["RF Vpp"]),
    make.manifest("T1/PM2", 0, ["Hour", None]),
    make.manifest("T1/PM1", 1, ["Gap"]),
    make.manifest("T1/PM1", 2, ["Never Ran"]),
]
LABELS = make.labels(
    ("equipment", "T1", None, "etch/er", -9),
    ("recipe", "SYS", "MAIN", "via", -9),
    ("chamber", "T1", "PM1", "std", -9),
    ("chamber", "T1", "PM2", "std", 0.5),
    ("chamber", "T1", "PM2", "wide", 3),
)
EXPECTED_CLEANED_ROWS = [
    ("a", "00", "etch/er-std-via", ["rf_vpp"], [1.0]),
    ("a", "01", "etch/er-std-via", ["gap", "hour"], [4.0, None]),
    *[("c", "01", "etch/er-std-via", ["gap", "hour"], [None, 5.0])] * 2,
    ("d", "03", "etch/er-std-via", ["gap"], [None]),
    ("e", "03", "etch/er-wide-via", ["hour"], [6.0]),
]


def make_conform_job(lake):
    spark = lake.root.spark
    manifests_df = make.table(spark, "sensor_manifests", MANIFESTS)
    return ConformJob(lake, manifests_df, make.table(spark, "catalog_labels", LABELS))


def cleaned(lake):
    return cleaned_ticks(lake).select("jid", "hour", "type_name", "sensors", "readings")


def assert_same_lake(lake, expected_lake):
    assert_same_rows(cleaned(lake), EXPECTED_CLEANED_ROWS)
    for table in TABLES:
        assert_same_rows(lake.catalog.read(table), expected_lake.catalog.read(table))


@pytest.fixture(scope="module")
def ticks(spark):
    return make.table(spark, "landed_ticks", TICKS)


@pytest.fixture(scope="module")
def in_one_batch(spark, ticks, tmp_path_factory):
    lake = DataLake(spark, tmp_path_factory.mktemp("lake"))
    make_conform_job(lake).run(ticks)
    return lake


def test_writes_one_dataset_per_type_with_one_column_per_sensor(spark, in_one_batch):
    assert_same_rows(cleaned(in_one_batch), EXPECTED_CLEANED_ROWS)
    dataset_df = spark.read.parquet(
        str(in_one_batch.cleaned.dataset("etch/er-wide-via"))
    )
    assert_same_rows(dataset_df.select("jid", "hour", "hour_"), [("e", 3, 6.0)])
    assert "gap" not in dataset_df.columns


def test_operation_log_has_one_row_per_run_with_valid_foreign_keys(in_one_batch):
    joined_df = log_df = in_one_batch.catalog.read("operation_log")
    for table in ("equipment", "chamber", "recipe"):
        joined_df = joined_df.join(
            in_one_batch.catalog.read(table).select(f"{table}_id"), f"{table}_id"
        )
    assert_same_rows(
        joined_df.select("jid", "carrier_id"), [(jid, "C1") for jid in "abcde"]
    )
    assert log_df.select("chamber_id").distinct().count() == 2


def test_hourly_runs_match_single_batch_and_replays_are_idempotent(
    ticks, lake, in_one_batch, monkeypatch
):
    monkeypatch.setattr(catalog_store, "TIER_VERSIONS", 2)
    job = make_conform_job(lake)
    for hour in (0, 1, 3):
        job.run_hour(ticks, at(hour))
    assert_same_lake(lake, in_one_batch)

    mtimes_before = get_file_mtimes(lake.root)
    job.run_hour(ticks, at(0))
    job.run(ticks)
    with pytest.raises(NoDataError):
        job.run_hour(ticks, at(2))
    assert get_file_mtimes(lake.root) == mtimes_before


def test_restart_completes_work_interrupted_by_crashes(
    ticks, lake, in_one_batch, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(make.SimulatedCrash):
        patch.setattr(Location, "create", make.crash)
        make_conform_job(lake).run(ticks)
    assert lake.catalog.read("operation_log").isEmpty()

    def publish_or_crash(staged, type_name, publish=lake.cleaned.publish):
        return make.crash() if "wide" in type_name else publish(staged, type_name)

    with monkeypatch.context() as patch, pytest.raises(make.SimulatedCrash):
        patch.setattr(lake.cleaned, "publish", publish_or_crash)
        make_conform_job(lake).run(ticks)
    published_mtimes = get_file_mtimes(lake.cleaned.dataset("etch/er-std-via"))
    assert published_mtimes and not lake.cleaned.finished_hours()

    # The restarted job has no manifests or labels, so it must recover from persisted state alone.
    job = make_conform_job(DataLake(lake.root.spark, lake.root))
    job.manifests, job.labels = job.manifests.limit(0), job.labels.limit(0)
    job.run(ticks)
    assert_same_lake(lake, in_one_batch)
    assert get_file_mtimes(lake.cleaned.dataset("etch/er-std-via")) == published_mtimes
    assert sorted(rows_of(job.report(ticks))) == [
        (at(0), "done", 2, 1, 1, 2),
        (at(1), "done", 3, 3, 1, 1),
        (at(2), "no_data", 0, 0, 0, 0),
        (at(3), "done", 3, 2, 2, 2),
    ]


def test_late_arriving_hour_is_stored_without_reverting_catalog(
    ticks, lake, in_one_batch
):
    job = make_conform_job(lake)
    job.run(ticks.filter("hour(batch_hour) != 1"))
    job.run(ticks)
    # The last hour was written before the late hour's sensor list arrived and is not rewritten.
    stale_row = ("d", "03", "etch/er-std-via", ["rf_vpp"], [None])
    assert_same_rows(
        cleaned(lake),
        [stale_row, *(row for row in EXPECTED_CLEANED_ROWS if row[0] != "d")],
    )
    assert_same_rows(lake.catalog.read("chamber"), in_one_batch.catalog.read("chamber"))
    assert cleaned_ticks(lake, HourRange.of(at(1))).count() == 3


def test_rejects_second_delivery_within_conformed_hour(spark, in_one_batch):
    with pytest.raises(ValueError, match="conformed without it"):
        make_conform_job(in_one_batch).run(
            make.table(spark, "landed_ticks", [make.tick("z", 1.5, None)])
        )


def test_late_arriving_runs_are_recorded_once(spark, in_one_batch, caplog):
    delivery_df = make.table(
        spark, "landed_ticks", [TICKS[2], make.tick("late", 1, {"Gap": 1.0})]
    )
    for _ in range(2):
        make_conform_job(in_one_batch).run(delivery_df)
    assert_same_rows(spark.read.parquet(str(in_one_batch.late_runs)), [(at(1), "late")])
    assert "1 runs came after their hour" in caplog.text


def test_recovers_unrouted_ticks_once_without_rewriting_existing_files(
    spark, ticks, lake, monkeypatch
):
    job = make_conform_job(lake)
    job.labels = make.table(spark, "catalog_labels", LABELS[:-1])
    job.run(ticks)
    rows_before = rows_of(cleaned(lake))
    mtimes_before = get_file_mtimes(lake.cleaned.root)
    assert read_recovered_ticks(lake).isEmpty()

    with monkeypatch.context() as patch, pytest.raises(make.SimulatedCrash):
        patch.setattr(lake.cleaned, "absorb", make.crash)
        recover_unrouted(lake, ticks)
    for _ in range(2):
        recover_unrouted(lake, ticks)
    recovered_row = ("b", "00", "etch/er-std-via", ["gap", "hour"], [None, 3.0])
    assert_same_rows(cleaned(lake), [*rows_before, recovered_row])
    assert_same_rows(read_recovered_ticks(lake).select("jid"), [("b",)])
    assert mtimes_before.items() < get_file_mtimes(lake.cleaned.root).items()


def test_hours_with_only_unrouted_ticks_are_marked_finished(ticks, lake):
    job = make_conform_job(lake)
    job.labels = job.labels.limit(0)
    job.run(ticks)
    assert lake.cleaned.finished_hours() == {at(0), at(1), at(3)}
    assert cleaned(lake).isEmpty()


def test_stream_matches_batch_despite_duplicate_delivery(
    spark, lake, in_one_batch, tmp_path
):
    for name, hours in {
        "first": [at(0)],
        "second": [at(1), at(3)],
        "again": [at(1)],
    }.items():
        delivered_ticks = [tick for tick in TICKS if tick["batch_hour"] in hours]
        make.write(tmp_path / "inbox" / name, "landed_ticks", delivered_ticks)
        stream_df = read_inbox(spark, str(tmp_path / "inbox"), SCHEMAS["landed_ticks"])
        conform_stream(
            stream_df, make_conform_job(lake), Schedule(str(tmp_path / "state"))
        ).awaitTermination()
    assert_same_lake(lake, in_one_batch)
