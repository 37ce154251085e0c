"""Pure-Python reference implementations of the archive queries, since SQL can't unzip files."""

import csv
import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow as pa

from tests.compare import connect
from waferlytics.queries.sql import load_statement


def clean_name(name: str) -> str:
    """Normalize a sensor name into a column name, one character at a time."""
    cleaned = ""
    for prev_char, char in zip(" " + name, name):
        if "A" <= char <= "Z" and ("a" <= prev_char <= "z" or "0" <= prev_char <= "9"):
            cleaned += "_"
        replacement = "_set" if char == "@" else "_" if char in " -.()[]" else char
        cleaned += (
            replacement.removeprefix("_") if cleaned.endswith("_") else replacement
        )
    return cleaned.lower().rstrip("_")


def first_finite_values(names, values) -> tuple[list[str], list[float]]:
    """Return the sorted cleaned names that have a finite value, and the first such value of each."""
    value_by_name = {}
    for name, value in zip(names, values):
        if name is not None and value is not None and math.isfinite(value):
            value_by_name.setdefault(clean_name(name), value)
    return sorted(value_by_name), [
        value_by_name[name] for name in sorted(value_by_name)
    ]


def _try_parse(convert, text):
    try:
        return convert(text)
    except (TypeError, ValueError):
        return None


def _number(text):
    value = _try_parse(float, text)
    return value if value is not None and math.isfinite(value) else None


def _unzip(content) -> list[tuple[str, str]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return [
            (member.filename, archive.read(member).decode())
            for member in archive.infolist()
        ]
    except zipfile.BadZipFile:
        return None


def _is_trace(name: str) -> bool:
    return name.startswith("tickdata_") and name.endswith(".csv")


class ArchiveOracle:
    """Computes the expected rows of each archive query from the tables in a folder."""

    def __init__(self, data_dir: str):
        self.database = connect(data_dir)
        exports = self.sql(
            "SELECT export_id, sensor_set, zip_bytes FROM trace_archives ORDER BY 1"
        )
        self.exports = [
            (export_id, sensor_set, _unzip(data))
            for export_id, sensor_set, data in exports
        ]
        self.traces = [
            (sensor_set, name, export_id, text)
            for export_id, sensor_set, members in self.exports
            for name, text in members or []
            if _is_trace(name)
        ]
        self.latest = {trace[:2]: trace for trace in self.traces}
        self.runs = self.sql(
            f"""
            SELECT DISTINCT jid, listed.tool_chamber, node_id, file_name, wafer_id, system_recipe,
                process_recipe, year, month, day, hour
            FROM ({load_statement("hourly_run_list")}) AS listed JOIN process_runs USING (jid)"""
        )

    def sql(self, query: str) -> list[tuple]:
        return self.database.sql(query).fetchall()

    def scan_trace_archives(self):
        for sensor_set, name, export_id, text in self.latest.values():
            header, *body = re.split("\r?\n", text)[15:] or [""]
            columns = next(csv.reader([header]))
            sensor_indices = [
                i
                for i, col in enumerate(columns)
                if col not in ("Time", "Step", "Sequence")
            ]
            for line_no, cells in enumerate(csv.reader(filter(None, body)), start=1):
                cells += [None] * len(columns)
                record = dict(zip(columns, cells))
                yield (
                    *(sensor_set, name, line_no, export_id),
                    _try_parse(datetime.fromisoformat, record.get("Time")),
                    _try_parse(int, record.get("Step")),
                    _try_parse(int, record.get("Sequence")),
                    [columns[i] for i in sensor_indices],
                    [_number(cells[i]) for i in sensor_indices],
                )

    def ingest_process_ticks(self, sensor_set="process"):
        selected = {row[:3] for row in self.sql(load_statement("selected_sensors"))}
        runs_by_trace = defaultdict(list)
        for run in self.runs:
            runs_by_trace[sensor_set, run[3]].append(run)
        for (
            trace_set,
            name,
            _,
            _,
            *position,
            sensors,
            readings,
        ) in self.scan_trace_archives():
            for run in runs_by_trace[trace_set, name]:
                selected_names = [
                    s if (trace_set, run[1], s) in selected else None for s in sensors
                ]
                names, values = first_finite_values(selected_names, readings)
                if names:
                    yield (*run[:7], *position, names, values, *run[7:])

    def ingest_oes_ticks(self):
        return self.ingest_process_ticks("oes")

    def audit_trace_archives(self):
        expected_files = {run[3] for run in self.runs}
        latest_counts = Counter(
            (trace[2], trace[1] in expected_files) for trace in self.latest.values()
        )
        for export_id, _, members in self.exports:
            n_traces = sum(_is_trace(name) for name, _ in members or [])
            unmatched = latest_counts[export_id, False]
            matched = latest_counts[export_id, True]
            counts = (
                len(members or []),
                n_traces,
                n_traces - unmatched - matched,
                unmatched,
                matched,
            )
            yield (export_id, members is not None, *counts)

    def parse_trace_names(self):
        pattern = r"tickdata_(\d{14})_([A-Za-z0-9.\s]+?)(?:_(\d+))?_WF ([^_]+)_([^_]+)_([^_]+)\.csv"
        for name in {
            name for _, _, members in self.exports for name, _ in members or []
        }:
            match = re.fullmatch(pattern, name, re.ASCII)
            yield (name, *(match.groups() if match else [None] * 6))

    def clean_run_headers(self):
        lines = (
            line for *_, text in self.traces for line in re.split("\r?\n", text)[:15]
        )
        for header, count in Counter(
            line.split(",")[0] for line in lines if "," in line
        ).items():
            valid_chars = [
                c
                for c in header
                if c.isascii() and (c.isalnum() or c.isspace() or c == "/")
            ]
            yield header, "".join(valid_chars).replace(" ", "_").lower(), count

    def union_tick_sources(self):
        for origin in ("process", "oes"):
            for tick in self.ingest_process_ticks(origin):
                hour = datetime(*map(int, tick[12:]))
                yield (origin, tick[0], tick[1], tick[3], hour, *tick[7:12])
        for *tick, entries in self.sql("""
            SELECT jid, tool_chamber, NULL, batch_hour, tick_time, step_no, seq_no,
                coalesce(readings, [])
            FROM landed_ticks"""):
            pairs = [(entry["sensor"], entry["reading"]) for entry in entries if entry]
            yield (
                "landed",
                *tick,
                *first_finite_values([p[0] for p in pairs], [p[1] for p in pairs]),
            )

    def run_trace_coverage(self):
        first_batch_hours = dict(
            self.sql("SELECT jid, min(batch_hour) FROM landed_ticks GROUP BY jid")
        )
        flags = defaultdict(list)
        for run in self.runs:
            hour = datetime(*map(int, run[7:]))
            archived = ("process", run[3]) in self.latest
            landed = run[0] in first_batch_hours
            late = landed and first_batch_hours[run[0]] >= hour + timedelta(hours=1)
            flags[hour, run[1]].append(
                (True, archived, landed, late, not (archived or landed))
            )
        return [(*key, *map(sum, zip(*rows))) for key, rows in flags.items()]

    def archives_to_cleaned_ticks(self):
        """Run the ``conform_ticks`` SQL on the ingested ticks and the extraction manifests."""
        fields = ("jid", "tick_time", "step_no", "seq_no", "sensors", "readings")
        ticks = [
            dict(zip(fields, (tick[0], *tick[7:12])))
            for tick in self.ingest_process_ticks()
        ]
        self.database.register("ingested", pa.Table.from_pylist(ticks))
        return self.sql(f"""
            WITH landed_ticks AS (
                SELECT * EXCLUDE (sensors, readings), date_trunc('hour', start_time) AS batch_hour,
                    list_transform(sensors, lambda s, n: {{sensor: s, reading: readings[n]}})
                        AS readings
                FROM ingested JOIN (SELECT DISTINCT * FROM process_runs) USING (jid)
            ), sensor_manifests AS (
                SELECT tool_chamber AS chamber_id, hour_start AS batch_hour, sensor_list
                FROM ({load_statement("extraction_manifest")})
            )
            SELECT * FROM ({load_statement("conform_ticks")})""")
