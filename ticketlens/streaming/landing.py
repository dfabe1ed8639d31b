"""Parquet files read as a stream while they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def landed_rows(spark: SparkSession, schema: T.StructType, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files in ``source_dir``, a folder or a pattern of folders.

    A batch takes all files that wait, so a backlog of many small files costs one batch and not one
    for each; ``files_per_trigger`` sets a limit."""
    stream = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(source_dir)
