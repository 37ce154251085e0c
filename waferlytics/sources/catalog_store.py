"""The equipment catalog, stored as versioned Parquet tables.

Parquet can't be updated in place, so a merge writes a new folder ``<table>/version=...`` for every
table, and then a commit file in ``_commits`` that references the version. Readers see only
committed versions, which makes a merge atomic. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from waferlytics.functions.hours import ONE_HOUR
from waferlytics.session import run_concurrently
from waferlytics.sources.files import Location
from waferlytics.sources.hourly import create_empty_df

_ID_COLUMNS_DDL = "equipment_id bigint, chamber_id bigint, recipe_id bigint"
_CHAMBER_COLUMNS_DDL = "equipment_name string, chamber_name string"
_RECIPE_COLUMNS_DDL = "system_recipe string, process_recipe string"

# Small tables, bounded by the fab's equipment count. Every version is a full snapshot.
SNAPSHOT_TABLES = {
    "equipment": """
        equipment_id bigint, equipment_name string, equipment_type string,
        labelled_at timestamp_ntz""",
    "chamber": f"""
        chamber_id bigint, {_CHAMBER_COLUMNS_DDL}, chamber_type string, sensor_list array<string>,
        labelled_at timestamp_ntz, listed_at timestamp_ntz""",
    "recipe": f"""
        recipe_id bigint, {_RECIPE_COLUMNS_DDL}, step_list array<int>, recipe_alias string,
        labelled_at timestamp_ntz""",
    "equipment_structure": f"""
        {_ID_COLUMNS_DDL}, equipment_name string, equipment_type string, chamber_name string,
        chamber_type string, {_RECIPE_COLUMNS_DDL}, recipe_alias string, first_seen timestamp_ntz""",
    "type_structure": """
        type_id bigint, equipment_type string, chamber_type string, recipe_alias string,
        type_name string, sensor_list array<string>, step_list array<int>,
        updated_at timestamp_ntz""",
}

# Append-only tables, sorted by their first column. Each version stores the rows it adds. Every
# TIER_VERSIONS versions of a tier are compacted into one of the next, so readers open few folders.
TIER_VERSIONS = 8
APPEND_ONLY_TABLES = {
    "operation_log": f"""
        jid string, {_ID_COLUMNS_DDL}, {_CHAMBER_COLUMNS_DDL}, {_RECIPE_COLUMNS_DDL}, cjid string, pjid string, carrier_id string,
        wafer_id string, wafer_type string, recipe_type string, recipe_status string,
        data_type string, start_time timestamp_ntz, end_time timestamp_ntz,
        created_at timestamp_ntz""",
    "deliveries": "batch_hour timestamp_ntz, jid string",
    "routes": f"batch_hour timestamp_ntz, {_CHAMBER_COLUMNS_DDL}, {_RECIPE_COLUMNS_DDL}, type_name string",
    "layouts": "batch_hour timestamp_ntz, type_name string, sensor_list array<string>",
}

TABLES = SNAPSHOT_TABLES | APPEND_ONLY_TABLES

# For each table, the other tables whose stored state its merge depends on.
_BASE_TABLES = ("equipment", "chamber", "recipe", "operation_log")
_TABLE_DEPENDENCIES = {
    "equipment_structure": _BASE_TABLES,
    **dict.fromkeys(
        ("type_structure", "routes", "layouts"), (*_BASE_TABLES, "equipment_structure")
    ),
}


class CatalogStore:
    """The catalog under ``root``. Stores all tables, or only ``tables`` and their dependencies."""

    def __init__(self, root: Location, tables: Sequence[str] = tuple(TABLES)):
        required_tables = {
            name
            for table in tables
            for name in (table, *_TABLE_DEPENDENCIES.get(table, ()))
        }
        self.root = root
        self.tables = tuple(table for table in TABLES if table in required_tables)

    def merged_hours(self) -> set[datetime]:
        """Return every ``batch_hour`` that has been merged."""
        return {hour for segment in self._segments() for hour in segment.hours}

    def read(self, table: str, hours: Iterable[datetime] | None = None) -> DataFrame:
        """Read a committed table. ``hours`` prunes an append-only table to the matching versions."""
        segments = self._segments()
        if table in SNAPSHOT_TABLES:
            segments = segments[-1:]
        elif hours is not None:
            requested_hours = set(hours)
            segments = [
                segment for segment in segments if requested_hours & segment.hours
            ]
        return self._read(table, segments)

    def commit(
        self, tables: Mapping[str, DataFrame], hours: Iterable[datetime]
    ) -> None:
        """Commit the tables as the next version and record ``hours`` as merged."""
        segments = self._segments()
        commit_number = (
            int(segments[-1].version.partition("-")[0]) + 1 if segments else 1
        )
        # Compaction cascades: each trailing full tier is merged into the new version.
        to_compact, tier, tier_capacity = [], 0, TIER_VERSIONS - 1
        while [segment.tier for segment in segments[-tier_capacity:]] == [
            tier
        ] * tier_capacity:
            to_compact, segments, tier = (
                to_compact + segments[-tier_capacity:],
                segments[:-tier_capacity],
                tier + 1,
            )
        # The random suffix avoids collisions with folders left by uncommitted attempts.
        version = f"{commit_number:09d}-{uuid.uuid4().hex[:8]}"

        def write_table(table: str) -> None:
            df = tables[table].select(*StructType.fromDDL(TABLES[table]).names)
            if table in APPEND_ONLY_TABLES and to_compact:
                df = df.union(self._read(table, to_compact)).orderBy(df.columns[0])
            else:
                df = df.hint("rebalance").sortWithinPartitions(df.columns[0])
            df.write.parquet(self._folder(table, version))

        run_concurrently(self.root.spark, write_table, self.tables)
        segment_hours = frozenset(hours).union(
            *(segment.hours for segment in to_compact)
        )
        segments.append(_Segment(version, tier, segment_hours))
        commit_json = json.dumps([segment.as_json() for segment in segments])
        (self.root / "_commits" / f"{commit_number:09d}.json").create(commit_json)

    def _segments(self) -> list["_Segment"]:
        commits = (self.root / "_commits").glob("[0-9]*.json")
        entries = (
            json.loads((self.root / "_commits" / commits[-1]).read_text())
            if commits
            else []
        )
        return [_Segment.from_json(entry) for entry in entries]

    def _read(self, table: str, segments: Sequence["_Segment"]) -> DataFrame:
        spark = self.root.spark
        schema = StructType.fromDDL(TABLES[table])
        folders = [self._folder(table, segment.version) for segment in segments]
        return (
            spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(spark, schema)
        )

    def _folder(self, table: str, version: str) -> str:
        return str(self.root / table / f"version={version}")


class _Segment(NamedTuple):
    """An active version of the append-only tables, with its compaction tier and the hours it covers."""

    version: str
    tier: int
    hours: frozenset[datetime]

    def as_json(self) -> dict:
        """Serialize the segment, run-length encoding consecutive hours as ``{first hour: count}``."""
        groups = groupby(
            enumerate(sorted(self.hours)), lambda pair: pair[1] - pair[0] * ONE_HOUR
        )
        hour_ranges = ([hour for _, hour in group] for _, group in groups)
        return self._asdict() | {
            "hours": {hours[0].isoformat(): len(hours) for hours in hour_ranges}
        }

    @classmethod
    def from_json(cls, entry: dict) -> "_Segment":
        hours = frozenset(
            datetime.fromisoformat(start) + offset * ONE_HOUR
            for start, count in entry["hours"].items()
            for offset in range(count)
        )
        return cls(entry["version"], entry["tier"], hours)
