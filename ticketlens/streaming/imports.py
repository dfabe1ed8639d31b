"""Continuous import of export rows into the ticket store.

Each micro-batch is classified against the store exactly as a batch import is
(header check, cleaning, noise, null keys, first wins, already stored), and its
outcome log and store append are written into folders named after the epoch.
A replayed epoch (after a failure between the sink write and the checkpoint
commit) finds its folders committed and writes nothing again, so every ticket
is appended once whatever the batch sizes or restarts. Because rows arrive in
load order, earlier batches are already in the store when a later batch runs,
which makes the streamed store equal to one batch import.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticketlens.operators import ingest
from ticketlens.sources.store import AppendTable
from ticketlens.sources.tables import EXPORT_ROWS, TICKETS
from ticketlens.streaming.landing import landed_rows

IMPORTED_COLUMNS = [
    "ticket_number",
    "file_name",
    "line_no",
    "title",
    "account",
    "created",
    "sub_issue_type",
    "issue_type",
]


def _epoch_label(epoch_id: int) -> str:
    return f"epoch-{epoch_id:012d}"


def import_batch(
    spark: SparkSession, batch: DataFrame, epoch_id: int, files: DataFrame | Callable[[], DataFrame], store: AppendTable, log: AppendTable
) -> None:
    """Classify one micro-batch and append its new tickets; idempotent per epoch."""
    label = _epoch_label(epoch_id)
    if not log.has_part(label):
        files = files() if callable(files) else files
        unknown = batch.join(files, "file_name", "left_anti").select("file_name").first()
        if unknown:
            raise ValueError(f"export file {unknown[0]} is not listed yet; restart the import once it is")
        lines = ingest.lines_in_load_order(files, batch)
        classified = ingest.classify(lines, store.read())
        log.append(classified.withColumn("imported_at", F.current_timestamp()), label=label)
    if not store.has_part(label):
        added = spark.read.parquet(log.part(label)).where(F.col("outcome") == ingest.ADDED)
        store.append(added.select(*ingest.STORE_COLUMNS).sortWithinPartitions("created"), label=label)


def log_table(spark: SparkSession, root: str) -> AppendTable:
    """The per-epoch outcome log of a streaming import: every classified line and its outcome."""
    fields = [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("import_batch", T.LongType()),
        T.StructField("arg_position", T.IntegerType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("_raw_key", T.StringType()),
        *[T.StructField(c, f.dataType) for c, f in zip(ingest.STORE_COLUMNS, _store_fields())],
        T.StructField("outcome", T.StringType()),
    ]
    return AppendTable(spark, root, T.StructType(fields))


def _store_fields():
    by_name = {f.name: f for f in TICKETS.fields}
    return [by_name[c] for c in ingest.STORE_COLUMNS]


def start_import_stream(
    spark: SparkSession,
    source_dir: str,
    files: DataFrame | Callable[[], DataFrame],
    store: AppendTable,
    work_dir: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start importing export-row Parquet files as they land in ``source_dir``.

    ``files`` may be a function that reads the file list; it is then read anew for each
    batch. A row whose file is not listed stops the batch before anything is written.
    Progress lives in ``work_dir/checkpoint``; restarting with the same folders
    resumes where the last committed batch ended.
    """
    log = log_table(spark, os.path.join(work_dir, "import_log"))
    rows = landed_rows(spark, EXPORT_ROWS, source_dir, files_per_trigger)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        import_batch(spark, batch, epoch_id, files, store, log)

    return (
        rows.writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(processingTime="0 seconds")
        .start()
    )


def imported_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """Tickets the stream has appended so far, with the export line each came from."""
    log = log_table(spark, os.path.join(work_dir, "import_log"))
    return log.read().where(F.col("outcome") == ingest.ADDED).select(*IMPORTED_COLUMNS)
