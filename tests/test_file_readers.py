"""Tests for reading wafer CSV files and wide tick files with schema drift."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import INF, at, make_df
from tests.compare import assert_same_rows
from waferlytics.plans.scoring import ParameterStudy
from waferlytics.plans.tick_files import profile_tick_files
from waferlytics.sources.files import Location
from waferlytics.sources.hourly import NoDataError
from waferlytics.sources.wafer_csv import CsvOptions, read_wafer_csv, write_wafer_csv
from waferlytics.sources.wide_ticks import read_wide_ticks


@pytest.fixture
def tick_files(spark, tmp_path):
    def write_files(columns_by_file):
        root = tmp_path / "wide ticks 100%"
        for name, columns in columns_by_file.items():
            path = root / f"year=2025/month=03/day=30/hour={name}.parquet"
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(pa.table(columns), path, row_group_size=2)
        return Location(spark, str(root))

    return write_files


@pytest.mark.parametrize("declared", [True, False])
def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, tmp_path, declared
):
    rows = [
        (" lot ü ", at(2.0000001), 0.1 + 0.2),
        ('a "b", c\\\nd', None, -INF),
        ("NULL", at(0), 5e-324),
        ("", at(1), None),
    ]
    df = make_df(
        spark, "`Carrier ID` string, time timestamp_ntz, `Step1 [a], b` double", rows
    )
    write_wafer_csv(df, str(tmp_path / "wafers"))
    options = CsvOptions(df.schema if declared else None)
    restored_df = read_wafer_csv(spark, str(tmp_path / "wafers"), csv=options)
    assert restored_df.schema == df.schema
    assert_same_rows(restored_df, [(lot or None, *rest) for lot, *rest in rows])


def test_numeric_looking_ids_are_read_as_strings(spark, tmp_path):
    lots = ("4711.1", "4711.10", "0815", "815")
    lines = [
        "carrier_id,wafer_id,response,step_a",
        *(f"{lot},01,1.5,2" for lot in lots),
    ]
    (tmp_path / "wafers.csv").write_text("\n".join(lines))
    study = ParameterStudy.read(spark, str(tmp_path / "wafers.csv"))
    assert_same_rows(study.table, [(lot, "01", 1.5, 2) for lot in lots])
    assert study.three_level_fits().filter("level = 'lot'").first().n == 4


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    path = tmp_path / "wafers.csv"
    path.write_text("remark\n" + f'"a ""quoted"" cell{" " * 1_000}"\n' * 10_000)
    assert read_wafer_csv(spark, str(path)).rdd.getNumPartitions() > 1
    multiline_df = read_wafer_csv(
        spark, str(path), csv=CsvOptions("remark string", multiline=True)
    )
    assert multiline_df.rdd.getNumPartitions() == 1


def test_ticks_use_source_file_sensors_despite_schema_drift(tick_files):
    root = tick_files(
        {
            "01/a": {
                "Tool/Chamber": ["T1/PM1"],
                "Step": [1],
                "RF.Vpp": [2**40],
                "Pressure": [0.5],
            },
            "01/b": {"RF.Vpp": [2.5], "Step": [2], "Dead": [None], "pressure": [0.25]},
            "02/c": {
                "Step": [3, 4, 5],
                "Time": [at(2.5)] * 3,
                "Gap": pa.array([7, 8, 9], "int32"),
            },
            "02/d": {"Step": [6], "Remark": ["no sensor"]},
        }
    )
    landed_df = read_wide_ticks(root, [at(1), at(2)])
    attribute_cols = ("step_no", "batch_hour", "tool_chamber", "tick_time")
    assert_same_rows(
        landed_df.select(*attribute_cols, "readings.sensor", "readings.reading"),
        [
            (1, at(1), "T1/PM1", None, ["RF.Vpp", "Pressure"], [2.0**40, 0.5]),
            (2, at(1), None, None, ["RF.Vpp", "Dead", "pressure"], [2.5, None, 0.25]),
            *[
                (step, at(2), None, at(2.5), ["Gap"], [step + 4.0])
                for step in (3, 4, 5)
            ],
            (6, at(2), None, None, [], []),
        ],
    )
    assert_same_rows(
        profile_tick_files(root, [at(1), at(2)]),
        [
            (at(1), "dead", 2, 0, None, None),
            (at(1), "pressure", 2, 2, 0.25, 0.5),
            (at(1), "rf_vpp", 2, 2, 2.5, 2.0**40),
            (at(2), "gap", 4, 3, 7.0, 9.0),
        ],
    )
    with pytest.raises(NoDataError):
        read_wide_ticks(root, [at(1), at(3)])


def test_sensor_names_may_collide_with_attribute_columns(tick_files):
    root = tick_files(
        {"01/a": {"Run": ["r"], "Step": [1], "STEP": [2], "Time": [3], "jid": [4]}}
    )
    landed_df = read_wide_ticks(root, [at(1)], {"Run": "jid", "Step": "step_no"})
    assert_same_rows(
        landed_df.select("jid", "step_no", "readings.sensor", "readings.reading"),
        [("r", 1, ["STEP", "Time", "jid"], [2.0, 3.0, 4.0])],
    )
