"""Schemas and loader for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "graph_edges": "src bigint, dst bigint",
    "vertex_labels": "id bigint, label int",
    "start_vertices": "request_id bigint, id bigint",
    "contacts": "src bigint, dst bigint, contact_time string, delivered_on date",
    "heldout_links": "src bigint, dst bigint",
    "edge_changes": "change_id bigint, src bigint, dst bigint, change_kind string, changed_at timestamp",
    "csv_lines": "line_id bigint, feed string, file_name string, line string",
}


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
