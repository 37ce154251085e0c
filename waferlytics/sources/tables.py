"""Schemas and a Parquet reader for the fab's input tables."""

from pyspark.sql import DataFrame, SparkSession

_RUN_HEADER_DDL = """
    start_time timestamp_ntz, end_time timestamp_ntz, system_recipe string, process_recipe string,
    contents string, lotid string, cjid string, pjid string, carrier_id string, wafer_id string,
    wafer_type string, recipe_type string, recipe_status string"""

# The wide wafer tables are omitted because their columns vary by site.
SCHEMAS = {
    "equipment_nodes": "node_id string, parent_id string, node_type string, node_text string",
    "sensor_responses": "node_id string, response_json string",
    "process_runs": f"""
        jid string, tool_chamber string, {_RUN_HEADER_DDL}, load_port string, slot int,
        processing_order_in_lot int, processing_order_per_chamber int, idle_time double,
        has_dummy_wafer boolean""",
    "trace_archives": """
        export_id bigint, archive_path string, sensor_set string, landed_at timestamp_ntz,
        zip_bytes binary""",
    "landed_ticks": f"""
        jid string, tool_chamber string, batch_hour timestamp_ntz, tick_time timestamp_ntz,
        step_no int, seq_no int, readings array<struct<sensor: string, reading: double>>,
        {_RUN_HEADER_DDL}""",
    "sensor_manifests": "chamber_id string, batch_hour timestamp_ntz, sensor_list array<string>",
    "catalog_labels": """
        edit_id bigint, kind string, name_1 string, name_2 string, label_text string,
        set_at timestamp_ntz""",
    "step_columns": """
        entry_no bigint, column_title string, process_step string, block_id string,
        column_type string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
