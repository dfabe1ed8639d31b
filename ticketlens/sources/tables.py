"""Table schemas and readers for the ticket data set.

A data directory holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select the declared columns so that the scan's ``ReadSchema`` only
carries what a job projects later; Catalyst prunes further from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TICKETS = T.StructType(
    [
        T.StructField("ticket_number", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("resources", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created", T.TimestampNTZType()),
        T.StructField("total_hours", T.DoubleType()),
        T.StructField("billed_hours", T.DoubleType()),
        T.StructField("sub_issue_type", T.StringType()),
        T.StructField("issue_type", T.StringType()),
        T.StructField("imported_at", T.TimestampType()),
    ]
)

EXPORT_ROWS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [
        T.StructField(name, T.StringType())
        for name in [
            "ticket_number",
            "title",
            "description",
            "account",
            "resources",
            "status",
            "created",
            "total_hours_worked",
            "billed_hours",
            "sub_issue_type",
            "issue_type",
            "queue",
        ]
    ]
)

EXPORT_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("import_batch", T.LongType()),
        T.StructField("arg_position", T.IntegerType()),
        T.StructField("header_line", T.StringType()),
        T.StructField("has_bom", T.BooleanType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

RECOMMENDATION_CACHE = T.StructType(
    [
        T.StructField("cache_key", T.StringType()),
        T.StructField("pattern_type", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("issue_type", T.StringType()),
        T.StructField("ticket_numbers", T.ArrayType(T.StringType())),
        T.StructField("result_json", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("run_seq", T.LongType()),
    ]
)

MODEL_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("is_repair", T.BooleanType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("reply_text", T.StringType()),
        T.StructField("called_at", T.TimestampType()),
        T.StructField("model", T.StringType()),
        T.StructField("cache_key", T.StringType()),
    ]
)

RUN_PATTERNS = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("ran_at", T.TimestampType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("force_refresh", T.BooleanType()),
        T.StructField("model", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("pattern_type", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("issue_type", T.StringType()),
        T.StructField("ticket_count", T.LongType()),
        T.StructField("cache_key", T.StringType()),
    ]
)

RUN_CLUSTERS = T.StructType(
    [T.StructField("cache_key", T.StringType()), T.StructField("ticket_numbers", T.ArrayType(T.StringType()))]
)

MODEL_PROMPTS = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("prompt_text", T.StringType())])

SCHEMAS = {
    "run_patterns": RUN_PATTERNS,
    "run_clusters": RUN_CLUSTERS,
    "model_prompts": MODEL_PROMPTS,
    "tickets": TICKETS,
    "export_rows": EXPORT_ROWS,
    "export_files": EXPORT_FILES,
    "recommendation_cache": RECOMMENDATION_CACHE,
    "model_calls": MODEL_CALLS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared column set and types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def empty(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with a table's schema."""
    return spark.createDataFrame([], SCHEMAS[name])
