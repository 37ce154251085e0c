"""End-to-end tests that run the main CLI subcommands and check their outputs."""

import json
import shutil

import pandas as pd
import pytest
from waferlytics.cli import main
from waferlytics.plans.conform import cleaned_ticks


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def as_csv(tiny_dir, tmp_path):
    def write_csv(name, rename_column=str):
        pdf = pd.read_parquet(f"{tiny_dir}/{name}.parquet", dtype_backend="pyarrow")
        pdf.rename(columns=rename_column).to_csv(tmp_path / f"{name}.csv", index=False)
        return tmp_path / f"{name}.csv"

    return write_csv


def test_empty_hour_fails_only_for_conform(run, tiny_dir, tmp_path, capsys):
    empty_hour_args = (
        "--data",
        tiny_dir,
        "--lake",
        tmp_path,
        "--hour",
        "1999-01-01T05",
    )
    run("ingest", "--sensor-set", "oes", *empty_hour_args)
    run("backfill", *empty_hour_args)
    assert "no_data" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no ticks were delivered"):
        run("conform", *empty_hour_args)


def test_score_and_drilldown_from_csv(run, as_csv, tmp_path):
    wafers_csv = as_csv(
        "wafer_params", lambda name: name.replace("response", "CD [nm]")
    )
    options = (
        wafers_csv,
        "--response",
        "CD [nm]",
        "--parameter-prefix",
        "step1_",
        "--out",
        tmp_path,
    )
    run("score", *options, "--weights", "avg=0.25")
    scores = pd.read_parquet(tmp_path / "scores").set_index("parameter")
    root_cause = scores.loc["step1_pressure_avg"]
    assert (
        len(scores) == 5 and root_cause.score == 0.25 * root_cause.score_unweighted > 0
    )

    rank = list(scores.index).index("step1_pressure_avg")
    run("drilldown", *options, "--weights", "avg=0.25", "--rank", rank)
    assert rank > 0 and len(pd.read_parquet(tmp_path / "view_lines")) == 12 * 50
    assert len(pd.read_parquet(tmp_path / "fits")) == 12
    assert set(pd.read_parquet(tmp_path / "boxes").variable) == {
        "CD [nm]",
        "step1_pressure_avg",
    }


def test_step_report_writes_three_tables(run, as_csv, tiny_dir, tmp_path):
    input_paths = (f"{tiny_dir}/step_wafers.parquet", as_csv("step_columns"))
    run(
        "step-report",
        *input_paths,
        "--split",
        "split_group",
        "--periods",
        1,
        "--out",
        tmp_path,
    )
    correlations, neighbors, summary = (
        pd.read_parquet(tmp_path / name)
        for name in ("correlations", "neighbors", "summary")
    )
    assert summary.total_parameters.sum() == len(correlations) > 0
    assert set(neighbors.main_ind) == set(
        correlations.indicator[correlations["class"] != ""]
    )


def test_train_and_predict_from_csv(run, as_csv, tmp_path):
    model_dir = tmp_path / "model"
    run(
        "train",
        as_csv("yield_wafers"),
        "--model",
        model_dir,
        "--trees",
        2,
        "--remove-outliers",
    )
    assert json.loads((model_dir / "report.json").read_text())["removed_rows"] > 0

    new_wafers_csv = as_csv("new_wafers")
    run(
        "predict",
        new_wafers_csv,
        "--model",
        model_dir,
        "--name",
        "v1",
        "--out",
        tmp_path,
    )
    predictions = pd.read_parquet(tmp_path / "predictions")
    assert list(predictions.used_model) == ["v1"] * len(
        pd.read_csv(new_wafers_csv).dropna()
    )

    numeric_ids = (
        pd.read_csv(new_wafers_csv)
        .dropna()[:2]
        .assign(lot_id=["0815", "815"], wafer_id="01")
    )
    numeric_ids.to_csv(tmp_path / "ids.csv", index=False)
    options = ("--model", model_dir, "--no-multiline", "--out", tmp_path / "2")
    run("predict", tmp_path / "ids.csv", *options)
    predictions = pd.read_parquet(tmp_path / "2" / "predictions")
    assert sorted(zip(predictions.lot_id, predictions.wafer_id)) == [
        ("0815", "01"),
        ("815", "01"),
    ]


def test_stream_processes_available_data_and_terminates(run, tiny_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(
        f"{tiny_dir}/landed_ticks.parquet", tmp_path / "inbox" / "ticks.parquet"
    )
    stream_args = ("--inbox", tmp_path / "inbox", "--checkpoint", tmp_path / "progress")
    run("stream-sensors", *stream_args, "--out", tmp_path / "sensors")
    assert pd.read_parquet(tmp_path / "sensors").is_live.any()
