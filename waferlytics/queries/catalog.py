"""Queries for the equipment catalog and cleaned ticks after processing all landed hours."""

from pyspark.sql import DataFrame, SparkSession

from waferlytics.operators import catalog, routing
from waferlytics.operators.partitioning import collect_distinct_values
from waferlytics.plans import conform, recovery
from waferlytics.plans.ingest import Fab
from waferlytics.queries.ingest import create_empty_lake
from waferlytics.sources.catalog_store import CatalogStore
from waferlytics.sources.scratch import create_scratch_folder
from waferlytics.sources.tables import read_table


def conform_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all landed hours and return the cleaned ticks for every equipment type."""
    lake = create_empty_lake(spark)
    conform.ConformJob.read(lake, data_dir).run(
        read_table(spark, data_dir, "landed_ticks")
    )
    return conform.cleaned_ticks(lake).drop("batch_hour")


def archives_to_cleaned_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and conform the process archives, and return the cleaned ticks."""
    lake = create_empty_lake(spark)
    archives = read_table(spark, data_dir, "trace_archives")
    labels = read_table(spark, data_dir, "catalog_labels")
    conform.ingest_and_conform(Fab.read(spark, data_dir), archives, labels, lake)
    return conform.cleaned_ticks(lake).drop("batch_hour")


def recover_unrouted_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill unrouted ticks using the labels as of the last hour, and return those ticks."""
    lake = create_empty_lake(spark)
    ticks = read_table(spark, data_dir, "landed_ticks")
    conform.ConformJob.read(lake, data_dir).run(ticks)
    recovery.recover_unrouted(lake, ticks)
    return recovery.read_recovered_ticks(lake).drop("batch_hour")


def merge_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table of tools, with their user-assigned types."""
    return _read_merged_table(spark, data_dir, "equipment").drop("labelled_at")


def merge_chambers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table of chambers, with their types and latest sensor lists."""
    return _read_merged_table(spark, data_dir, "chamber").drop(
        "labelled_at", "listed_at"
    )


def merge_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table of recipes, with their aliases and first-seen step lists."""
    return _read_merged_table(spark, data_dir, "recipe").drop("labelled_at")


def merge_operation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged operation log: one row per run, linked to its tool, chamber and recipe."""
    return _read_merged_table(spark, data_dir, "operation_log")


def merge_equipment_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table that maps recipes to the chambers they have run on."""
    return _read_merged_table(spark, data_dir, "equipment_structure").drop("first_seen")


def upsert_type_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table of equipment types, with the union of their sensors and steps."""
    return _read_merged_table(spark, data_dir, "type_structure")


def type_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and sensor columns for each chamber and recipe in the merged catalog."""
    store = _build_merged_store(spark, data_dir, "type_structure")
    return catalog.type_lookup(
        store.read("equipment_structure"), store.read("type_structure")
    )


def recipe_step_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps executed per recipe, chamber and hour."""
    return catalog.recipe_step_lists(read_table(spark, data_dir, "landed_ticks"))


def route_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type that ticks are routed to per hour, chamber and recipe (null if unrouted)."""
    ticks = read_table(spark, data_dir, "landed_ticks")
    return routing.count_routed_ticks(ticks, _dry_run_merge(spark, data_dir).routes)


def active_type_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's sensor columns for every hour in which it receives ticks."""
    return _dry_run_merge(spark, data_dir).layouts


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("landed_ticks", "sensor_manifests", "catalog_labels")
    return [read_table(spark, data_dir, name) for name in table_names]


def _read_merged_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return _build_merged_store(spark, data_dir, table_name).read(table_name)


def _build_merged_store(
    spark: SparkSession, data_dir: str, table_name: str
) -> CatalogStore:
    ticks, manifests, labels = _read_inputs(spark, data_dir)
    store = CatalogStore(create_scratch_folder(spark, "catalog"), [table_name])
    hours = collect_distinct_values(ticks, "batch_hour")
    conform.merge_into_catalog(store, ticks, manifests, labels, hours)
    return store


def _dry_run_merge(spark: SparkSession, data_dir: str) -> catalog.CatalogMerge:
    ticks, manifests, labels = _read_inputs(spark, data_dir)
    hours = collect_distinct_values(ticks, "batch_hour")
    return conform.plan_merge(
        create_empty_lake(spark).catalog, ticks, manifests, labels, hours
    )
