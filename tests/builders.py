"""Builders for small test input tables. All names, values and corrupt files are synthetic."""

import io
import warnings
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waferlytics.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")


class SimulatedCrash(Exception):
    """Raised to simulate an abrupt job failure."""


def crash(*_) -> None:
    raise SimulatedCrash


def at(hours: float) -> datetime:
    """Return a time ``hours`` into a day when the session time zone skips 02:00-03:00 for DST."""
    return datetime(2025, 3, 30) + timedelta(hours=hours)


def arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. ``schema`` is DDL or an input table name; missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(list(rows), arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from the result of ``arrow_table``."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(arrow_table(schema, rows), spark_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples."""
    names = StructType.fromDDL(schema).names
    return table(spark, schema, (dict(zip(names, row)) for row in rows))


def write(path: Path, schema: str, rows: Iterable[Mapping]) -> None:
    """Write the result of ``arrow_table`` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)


def get_file_mtimes(folder) -> dict[str, int]:
    """Map every file under a local folder to its modification time, for detecting changes."""
    paths = (path for path in Path(str(folder)).rglob("*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in paths}


def node(node_id, parent_id, node_type, node_text) -> dict:
    return dict(
        node_id=node_id, parent_id=parent_id, node_type=node_type, node_text=node_text
    )


def sensor_group(label, *names, is_hsm=False) -> dict:
    """Build a sensor group in the equipment service's response format."""
    members = [{"text": name, "isHSM": is_hsm} for name in names]
    return {"label": label, "isHSM": False, "member": members}


def run(jid: str, start: datetime, tool_chamber: str = "T1/PM1", **attributes) -> dict:
    return {
        "jid": jid,
        "tool_chamber": tool_chamber,
        "start_time": start,
        "end_time": start + timedelta(minutes=2),
        "system_recipe": "SYS",
        "process_recipe": "MAIN",
        "pjid": "PJ/7",
        "wafer_id": f"WF {jid}",
        "carrier_id": "C1",
        "load_port": "LP1",
        "slot": 3,
    } | attributes


def trace_name(run: Mapping) -> str:
    job = str(run["pjid"]).replace("/", "_")
    template = (
        "tickdata_{start_time:%Y%m%d%H%M%S}_{job}_{wafer_id}_{load_port}_{slot}.csv"
    )
    return template.format(job=job, **run)


def trace_csv(*lines: str, line_end: str = "\n") -> str:
    """Build the contents of a trace file: a preamble followed by the given header and data lines."""
    preamble = ["Lot_ID,K1", "Slot #,3", "no comma", *["Tool/Chamber,T1/PM1"] * 12]
    return line_end.join([*preamble, *lines, ""])


def zip_members(*members: tuple[str, str]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, text in members:
            archive.writestr(name, text)
    return buffer.getvalue()


def archive(export_id: int, content: bytes | None, sensor_set: str = "process") -> dict:
    return {
        "export_id": export_id,
        "archive_path": f"exports/job_{export_id}.zip",
        "sensor_set": sensor_set,
        "landed_at": at(9),
        "zip_bytes": content,
    }


def tick(
    jid: str, hour: float, readings, tool_chamber: str = "T1/PM1", **attributes
) -> dict:
    """Build a landed tick. ``readings`` is (sensor, value) pairs, an equivalent mapping, or None."""
    pairs = readings.items() if isinstance(readings, Mapping) else readings
    entries = pairs and [
        {"sensor": sensor, "reading": value} for sensor, value in pairs
    ]
    tick_fields = {
        "batch_hour": at(hour),
        "tick_time": at(hour),
        "step_no": 1,
        "seq_no": 1,
    }
    return (
        run(jid, at(hour), tool_chamber)
        | tick_fields
        | {"readings": entries}
        | attributes
    )


def manifest(chamber_id: str, hour: float, sensor_list) -> dict:
    return {
        "chamber_id": chamber_id,
        "batch_hour": at(hour),
        "sensor_list": sensor_list,
    }


def labels(*edits: tuple) -> list[dict]:
    """Build label edits with ascending ids from (kind, name_1, name_2, label, hour) tuples."""
    return [
        dict(
            edit_id=i,
            kind=kind,
            name_1=name_1,
            name_2=name_2,
            label_text=text,
            set_at=at(hour),
        )
        for i, (kind, name_1, name_2, text, hour) in enumerate(edits)
    ]
