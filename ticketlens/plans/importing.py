"""Import jobs: check, clean and load export rows into the ticket store.

Stateless views (``export_header_check``, ``clean_export_rows``, ``noise_filter``,
``imported_tickets``, ``merge_exports`` ...) only read. The import itself
(``run_import``) classifies every export line once, writes that log to the run
folder, appends the added tickets to the store as one committed write, and
reports per file from the log, so the store, the quarantine table and the
report agree and the expensive classification runs once.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.numeric import DECIMAL_TEXT
from ticketlens.functions.text import null_if_missing
from ticketlens.operators import detect, ingest
from ticketlens.operators.history import history_from_days
from ticketlens.operators.window import Window, in_window
from ticketlens.session import run_folder
from ticketlens.sources.csv_exports import read_exports
from ticketlens.sources.daily_counts import DailyCounts
from ticketlens.sources.monthly_store import MonthlyStore
from ticketlens.sources.store import AppendTable
from ticketlens.sources.tables import TICKETS, read_table, table_path


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_rows")


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export file's missing and extra header names."""
    return ingest.header_check(export_files(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.lines_in_load_order(export_files(spark, data_dir), export_rows(spark, data_dir))


CLEAN_OUTPUT = ["file_name", "line_no", *ingest.CLEAN_COLUMNS]


def clean_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned ticket columns for every line of files with a complete header."""
    return _lines(spark, data_dir).where(F.col("ok")).select(*CLEAN_OUTPUT)


def noise_filter(
    spark: SparkSession,
    data_dir: str,
    issue_types=tuple(ingest.EXCLUDED_ISSUE_TYPES),
    sub_issue_types=tuple(ingest.EXCLUDED_SUB_ISSUE_TYPES),
) -> DataFrame:
    """Cleaned lines that are not noise."""
    kept = _lines(spark, data_dir).where(F.col("ok") & ~ingest.is_noise(issue_types, sub_issue_types))
    return kept.select("file_name", "line_no", "ticket_number", "issue_type", "sub_issue_type")


def classified_lines(spark: SparkSession, data_dir: str, store: DataFrame | None = None) -> DataFrame:
    """Every export line with its import outcome against ``store`` (default: the data set's tickets)."""
    store = store if store is not None else read_table(spark, data_dir, "tickets")
    return ingest.classify(_lines(spark, data_dir), store)


ADDED_COLUMNS = [
    "ticket_number",
    "file_name",
    "line_no",
    "title",
    "account",
    "resources",
    "status",
    "created",
    "total_hours",
    "billed_hours",
    "sub_issue_type",
    "issue_type",
]


def imported_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tickets an import over the current store would append, with their source line."""
    added = classified_lines(spark, data_dir).where(F.col("outcome") == ingest.ADDED)
    return added.select(*ADDED_COLUMNS)


def merge_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exports merged, last copy of each ticket winning; the store is not read."""
    lines = _lines(spark, data_dir).where(
        F.col("ok") & ~ingest.is_noise() & F.col("ticket_number").isNotNull()
    )
    return ingest.last_wins(lines).select("ticket_number", *[c for c in CLEAN_OUTPUT if c != "ticket_number"])


def run_import(
    spark: SparkSession,
    store: AppendTable | MonthlyStore,
    files: DataFrame,
    rows: DataFrame,
    run_dir: str,
    run_time: dt.datetime | None = None,
    issue_types: Iterable[str] = ingest.EXCLUDED_ISSUE_TYPES,
    sub_issue_types: Iterable[str] = ingest.EXCLUDED_SUB_ISSUE_TYPES,
) -> DataFrame:
    """Import the export files into ``store``, without lines of the listed issue and sub-issue types.

    The classification is computed once and kept (in memory, spilling to disk;
    it is deterministic, so a lost block is recomputed to the same rows), the
    added tickets are appended as one committed write, and a narrow outcome log
    (line, raw key, outcome) is written to ``run_dir/import_log``; the per-file
    report is read from that log. Rerunning over the grown store adds nothing; a
    run that dies before its commit leaves the store as it was.
    """
    rows = rows.join(files.select("file_name"), "file_name", "left_semi")
    stamp = run_time or dt.datetime.now(dt.timezone.utc)
    lines = ingest.lines_in_load_order(files, rows)
    classified = (
        ingest.classify(lines, store.holding(lines), issue_types, sub_issue_types)
        .withColumn("imported_at", F.lit(stamp).cast("timestamp"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        added = classified.where(F.col("outcome") == ingest.ADDED).select(*ingest.STORE_COLUMNS)
        # sorted by creation time inside each file, so Parquet row-group statistics let
        # the detection window's pushed-down bound skip old row groups
        store.append(added.sortWithinPartitions("created"))
        log_path = os.path.join(run_dir, "import_log")
        classified.select(*LOG_COLUMNS).write.parquet(log_path)
    finally:
        classified.unpersist()
    return ingest.file_report(files, spark.read.parquet(log_path))


LOG_COLUMNS = ["file_name", "line_no", "_raw_key", "ticket_number", "outcome", "imported_at"]


def seeded_store(spark: SparkSession, data_dir: str, run_dir: str) -> AppendTable:
    return AppendTable(spark, os.path.join(run_dir, "store"), TICKETS, base=table_path(data_dir, "tickets"))


def import_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every export file in load order into a store seeded with the data set's
    tickets; one report row per file."""
    run_dir = run_folder(spark, "import")
    store = seeded_store(spark, data_dir, run_dir)
    report = run_import(spark, store, export_files(spark, data_dir), export_rows(spark, data_dir), run_dir)
    return report


def _first_half(files: DataFrame) -> DataFrame:
    """The files of the first half of the import batches."""
    batches = files.select("import_batch").distinct()
    return files.join(batches.orderBy("import_batch").limit(batches.count() // 2), "import_batch", "left_semi")


def import_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the first half of the import batches, as if the job stopped there, then
    rerun over all files; returns the resulting store."""
    run_dir = run_folder(spark, "restart")
    store = seeded_store(spark, data_dir, run_dir)
    files, rows = export_files(spark, data_dir), export_rows(spark, data_dir)
    first_half = _first_half(files)
    run_import(spark, store, first_half, rows, os.path.join(run_dir, "first")).collect()
    run_import(spark, store, files, rows, os.path.join(run_dir, "again")).collect()
    return store.read().select("ticket_number", "title", "account", "issue_type", "created", "sub_issue_type")


def history_after_import(spark: SparkSession, data_dir: str, window: Window = Window()) -> DataFrame:
    """The trend of every account and issue after two imports, from daily counts that were kept up to date.

    After each import only the tickets that it added are counted."""
    run_dir = run_folder(spark, "history")
    store, counts = seeded_store(spark, data_dir, run_dir), DailyCounts(spark, os.path.join(run_dir, "daily_counts"))
    counts.catch_up(store)
    files, rows = export_files(spark, data_dir), export_rows(spark, data_dir)
    first_half = _first_half(files)
    for name, part in {"first": first_half, "second": files.join(first_half, "file_name", "left_anti")}.items():
        run_import(spark, store, part, rows, os.path.join(run_dir, name))
        counts.catch_up(store)
    return history_from_days(counts.read(), window)


def store_by_month(spark: SparkSession, data_dir: str, window: Window = Window()) -> DataFrame:
    """Lay the store out by month, import all exports into it, and report every month's tickets."""
    run_dir = run_folder(spark, "months")
    store = MonthlyStore(spark, os.path.join(run_dir, "store"))
    given = store.append(read_table(spark, data_dir, "tickets"))
    run_import(spark, store, export_files(spark, data_dir), export_rows(spark, data_dir), run_dir)
    held = store.parts().groupBy("month").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("append") != given).alias("added")
    )
    seen = store.window(window).groupBy("month").agg(F.count(F.lit(1)).alias("in_window"))
    return held.join(seen, "month", "left").na.fill(0, ["in_window"])


def rejected_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line that adds no ticket, with the first reason, written beside the store."""
    run_dir = run_folder(spark, "quarantine")
    rejected = classified_lines(spark, data_dir).where(F.col("outcome") != ingest.ADDED)
    path = os.path.join(run_dir, "rejected_rows")
    rejected.select("file_name", "line_no", F.col("_raw_key").alias("ticket_number"), F.col("outcome").alias("reason")).write.parquet(path)
    return spark.read.parquet(path)


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file, the dirty cells and rows an import would meet."""
    files = export_files(spark, data_dir)
    checked = ingest.header_check(files)
    raw = export_rows(spark, data_dir)
    cleaned = ingest.clean_cells(raw.withColumn("_created_raw", null_if_missing("created")).withColumn(
        "_hours_raw", null_if_missing("total_hours_worked")
    ).withColumn("_hours_ok", F.col("total_hours_worked").rlike(DECIMAL_TEXT)))
    # rows without a key match nothing, so they stay out of the joins and spread evenly
    keyed, keyless = cleaned.where("ticket_number is not null"), cleaned.where("ticket_number is null")
    store_keys = (
        read_table(spark, data_dir, "tickets")
        .select("ticket_number")
        .join(keyed.select("ticket_number"), "ticket_number", "left_semi")
        .withColumn("_in_store", F.lit(True))
    )
    first_line = keyed.groupBy("file_name", "ticket_number").agg(F.min("line_no").alias("_first_line"))
    flagged = (
        keyed.join(first_line, ["file_name", "ticket_number"])
        .join(store_keys, "ticket_number", "left")
        .unionByName(keyless, allowMissingColumns=True)
    )
    counts = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ticket_number").isNull()).alias("null_keys"),
        F.count_if(F.col("_created_raw").isNotNull() & F.col("created").isNull()).alias("bad_created"),
        F.count_if(F.col("_hours_raw").isNotNull() & ~F.col("_hours_ok")).alias("bad_hours"),
        F.count_if(ingest.is_noise()).alias("noise"),
        F.count_if(F.col("ticket_number").isNotNull() & (F.col("line_no") > F.col("_first_line"))).alias("repeated"),
        F.count_if(F.col("ticket_number").isNotNull() & F.coalesce(F.col("_in_store"), F.lit(False))).alias("stored"),
    )
    zero = F.lit(0).cast("long")
    return checked.join(counts, "file_name", "left").select(
        "file_name",
        F.col("ok").alias("header_ok"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ["rows", "null_keys", "bad_created", "bad_hours", "noise", "repeated", "stored"]],
    )


VERSION_COLUMNS = [
    "title",
    "description",
    "account",
    "resources",
    "status",
    "created",
    "total_hours",
    "billed_hours",
    "sub_issue_type",
    "issue_type",
]


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets exported more than once whose copies disagree.

    Versions are the distinct value structs per ticket (nulls group together),
    counted by a two-level aggregate that stays skew-safe; first and last file
    come from ``min``/``max`` of a load-order struct.
    """
    lines = _lines(spark, data_dir).where(F.col("ok") & F.col("ticket_number").isNotNull())
    version = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    per_ticket = lines.groupBy("ticket_number").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("versions"),
        F.min(F.struct(*ingest.LOAD_ORDER, "file_name")).alias("_first"),
        F.max(F.struct(*ingest.LOAD_ORDER, "file_name")).alias("_last"),
    )
    return per_ticket.where(F.col("versions") >= 2).select(
        "ticket_number",
        "copies",
        "versions",
        F.col("_first.file_name").alias("first_file"),
        F.col("_last.file_name").alias("last_file"),
    )


def refresh_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store brought up to date: stored tickets take the values of newer exported copies, unseen ones are added.

    The refreshed store is written to the run folder, each ticket once, with how it
    changed; a ticket's ``imported_at`` becomes the export time of the copy it took.
    """
    exported = export_files(spark, data_dir).select("file_name", "exported_at")
    copies = _lines(spark, data_dir).where(F.col("ok") & ~ingest.is_noise() & F.col("ticket_number").isNotNull())
    newest = copies.join(exported, "file_name").groupBy("ticket_number").agg(
        F.max(F.struct("exported_at", *ingest.LOAD_ORDER, *VERSION_COLUMNS)).alias("_new")
    )
    stored = read_table(spark, data_dir, "tickets").withColumn("_stored", F.lit(True))
    unseen = F.col("_stored").isNull()
    taken = unseen | (F.col("_new.exported_at") > F.col("imported_at"))
    differs = ~F.struct(*VERSION_COLUMNS).eqNullSafe(F.struct(*[F.col(f"_new.{c}").alias(c) for c in VERSION_COLUMNS]))
    refreshed = stored.join(newest, "ticket_number", "full_outer").select(
        "ticket_number",
        F.when(unseen, F.lit("new")).when(taken & differs, F.lit("updated")).otherwise(F.lit("unchanged")).alias("change"),
        *[F.when(taken, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in VERSION_COLUMNS],
        F.when(taken, F.col("_new.exported_at")).otherwise(F.col("imported_at")).alias("imported_at"),
    )
    path = os.path.join(run_folder(spark, "refresh"), "store")
    refreshed.write.parquet(path)
    return spark.read.parquet(path).drop("imported_at")


def noise_exclusion_effect(spark: SparkSession, data_dir: str, window: Window = Window()) -> DataFrame:
    """Patterns whose size depends on whether an import leaves out noise."""
    files, rows = export_files(spark, data_dir), export_rows(spark, data_dir)

    def patterns(size: str, **lists) -> DataFrame:
        run_dir = run_folder(spark, "noise")
        store = seeded_store(spark, data_dir, run_dir)
        run_import(spark, store, files, rows, run_dir, **lists)
        found = detect.detect_patterns(in_window(store.read(), window))
        return found.select(*detect.PATTERN_KEY, F.col("ticket_count").alias(size))

    both = patterns("excluded_count").join(
        patterns("full_count", issue_types=(), sub_issue_types=()), detect.PATTERN_KEY, "full_outer"
    )
    return both.na.fill(0, ["excluded_count", "full_count"]).where("excluded_count <> full_count")


def import_csv(
    spark: SparkSession,
    paths: list[str],
    store: AppendTable,
    run_dir: str,
    import_batch: int = 0,
    issue_types: Iterable[str] = ingest.EXCLUDED_ISSUE_TYPES,
    sub_issue_types: Iterable[str] = ingest.EXCLUDED_SUB_ISSUE_TYPES,
) -> DataFrame:
    """Import export CSV files, in argument order, into ``store``; one report row per file.

    A file whose header lacks a required column is reported with the missing names, one
    that cannot be read with the reason, as ``unreadable``. Both load nothing; the others load
    as if these had not been given.
    """
    files, rows, failed = read_exports(spark, paths, run_dir, import_batch)
    report = run_import(spark, store, files, rows, run_dir, issue_types=issue_types, sub_issue_types=sub_issue_types)
    none = [F.lit(0).cast("long").alias(c) for c in ("new_tickets", "skipped", "rejected")]
    failed = failed.select("file_name", F.lit("error").alias("status"), *none, "error", F.lit(True).alias("unreadable"))
    return report.withColumn("unreadable", F.lit(False)).unionByName(failed)


def merge_csv(
    spark: SparkSession,
    paths: list[str],
    run_dir: str | None = None,
    issue_types: Iterable[str] = ingest.EXCLUDED_ISSUE_TYPES,
    sub_issue_types: Iterable[str] = ingest.EXCLUDED_SUB_ISSUE_TYPES,
) -> DataFrame:
    """Export CSV files merged into one ticket set, the last copy of each ticket winning.

    Files that cannot be read are left out."""
    files, rows, _ = read_exports(spark, paths, run_dir or run_folder(spark, "merge"))
    lines = ingest.lines_in_load_order(files, rows).where(
        F.col("ok") & ~ingest.is_noise(issue_types, sub_issue_types) & F.col("ticket_number").isNotNull()
    )
    return ingest.last_wins(lines)
