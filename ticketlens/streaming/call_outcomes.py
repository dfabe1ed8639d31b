"""Recommendation request outcomes tracked continuously from the model call log.

Each micro-batch drops the calls that it repeats or that an earlier batch brought, and reduces
the others to the per-request aggregates of the batch job. These are stored under the batch's epoch,
and merge like the calls do, so a request whose calls span several micro-batches keeps
accumulating. The ids of all calls are kept for good, because the log may repeat a row at any time;
they grow with the log, by one number a call.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticketlens.operators import calls
from ticketlens.sources.store import AppendTable, committed_folders
from ticketlens.sources.tables import MODEL_CALLS
from ticketlens.streaming.landing import landed_rows


def start_call_outcomes(
    spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start tracking outcomes from model-call Parquet files landing in ``source_dir``."""
    root = os.path.join(work_dir, "requests")
    seen = AppendTable(spark, os.path.join(work_dir, "calls"), T.StructType([MODEL_CALLS["call_id"]]))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        label = f"epoch-{epoch_id:012d}"
        if seen.has_part(label):
            return
        earlier = seen.read().withColumnRenamed("call_id", "seen_id")
        new = calls.distinct_calls(batch).join(earlier, F.col("call_id").eqNullSafe(F.col("seen_id")), "left_anti")
        aggregated = calls.request_aggregates(new)
        requests = AppendTable(spark, root, aggregated.schema)
        if not requests.has_part(label):
            requests.append(aggregated, label=label)
        # the ids come last: an epoch that broke off before them does not take its own calls for repeated ones
        seen.append(batch.select("call_id").distinct(), label=label)

    return (
        landed_rows(spark, MODEL_CALLS, source_dir, files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .start()
    )


def current_outcomes(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per request, the outcome as of the latest processed batch."""
    parts = committed_folders(spark, os.path.join(work_dir, "requests", "appends"))
    if not parts:
        raise RuntimeError("no batch has been processed yet")
    return calls.outcome_columns(calls.merged_aggregates(spark.read.parquet(*parts)))
