"""Whole analysis runs: window the store, summarise, detect, rank and write the
pattern tables; optionally import export files first.

Each side table is written once to the run folder and read back, so later steps
reuse materialised results instead of recomputing the detection lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import detect, rank
from ticketlens.operators.window import Window, in_window
from ticketlens.plans.detection import STANDARD, report_rows, tickets
from ticketlens.plans.importing import export_files, export_rows, import_csv, run_import, seeded_store
from ticketlens.session import run_folder
from ticketlens.sources.store import AppendTable

RESULT_COLUMNS = [
    "rank",
    "pattern_type",
    "account",
    "group_key",
    "issue_type",
    "contact",
    "burst_date",
    "ticket_count",
    "unique_contacts",
    "cluster_age_days",
    "recurrence_rate",
    "account_noise_ratio",
    "breakdown",
    "ticket_numbers",
]


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def analyze(
    spark: SparkSession, store: DataFrame, out_dir: str, window: Window = STANDARD, top: int = 20
) -> DataFrame:
    """Run a model-free analysis of ``store`` and write its tables under ``out_dir``:
    ``window_counts`` (tickets per account and issue type), ``overview``,
    ``top_accounts``, ``top_issue_types``, ``patterns``, ``members`` and ``report``. Returns the ranked top patterns with breakdown and members.
    An empty window gives empty tables and zero rows."""
    w = in_window(store, window)
    # one scan of the window feeds all three summaries through a small count table
    cells = _write(
        w.groupBy("account", "issue_type").agg(F.count(F.lit(1)).alias("n")), os.path.join(out_dir, "window_counts")
    )
    _write(
        cells.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("tickets"),
            F.count_distinct("account").alias("accounts"),
        ),
        os.path.join(out_dir, "overview"),
    )
    _write(rank.top_totals(cells, "account", "n", 10), os.path.join(out_dir, "top_accounts"))
    _write(rank.top_totals(cells, "issue_type", "n", 10), os.path.join(out_dir, "top_issue_types"))
    totals = cells.groupBy("account").agg(F.sum("n").alias("account_tickets"))
    patterns = _write(detect.detect_patterns(w, totals=totals).select(*detect.PATTERN_COLUMNS), os.path.join(out_dir, "patterns"))
    members = _write(detect.pattern_members(w, patterns), os.path.join(out_dir, "members"))
    ranked = rank.rank_patterns(patterns, top)
    ranked = _write(ranked, os.path.join(out_dir, "ranked"))
    _write(report_rows(ranked), os.path.join(out_dir, "report"))
    top_members = members.join(ranked.select(*detect.PATTERN_KEY), detect.PATTERN_KEY, "left_semi")
    breakdown = detect.breakdown_arrays(detect.pattern_breakdown(top_members))
    numbers = top_members.groupBy(*detect.PATTERN_KEY).agg(
        F.array_sort(F.collect_list("ticket_number")).alias("ticket_numbers")
    )
    return (
        ranked.join(breakdown, detect.PATTERN_KEY, "left")
        .join(numbers, detect.PATTERN_KEY, "left")
        .select(*RESULT_COLUMNS)
    )


def analyze_patterns(spark: SparkSession, data_dir: str, window: Window = STANDARD, top: int = 20) -> DataFrame:
    """A model-free analysis run over the data set's ticket store."""
    return analyze(spark, tickets(spark, data_dir), run_folder(spark, "analyze"), window, top)


def import_then_analyze(spark: SparkSession, data_dir: str, window: Window = STANDARD, top: int = 20) -> DataFrame:
    """Import every export file into a store seeded with the data set's tickets, then
    analyse the grown store."""
    run_dir = run_folder(spark, "import-analyze")
    store = seeded_store(spark, data_dir, run_dir)
    report = run_import(spark, store, export_files(spark, data_dir), export_rows(spark, data_dir), run_dir)
    return _analyze_import(spark, store, report, run_dir, window, top)


def import_csv_then_analyze(
    spark: SparkSession, paths: list[str], store: AppendTable, run_dir: str, window: Window = STANDARD, top: int = 20
) -> DataFrame:
    """Import export CSV files, in argument order, into ``store``, then analyse the grown store."""
    report = import_csv(spark, paths, store, run_dir)
    return _analyze_import(spark, store, report, run_dir, window, top)


def _analyze_import(spark, store: AppendTable, report: DataFrame, run_dir: str, window: Window, top: int) -> DataFrame:
    _write(report, os.path.join(run_dir, "import_report"))
    result = analyze(spark, store.read(), os.path.join(run_dir, "analysis"), window, top)
    return result.select(
        "rank",
        "pattern_type",
        "account",
        "group_key",
        "issue_type",
        "ticket_count",
        "unique_contacts",
        "recurrence_rate",
        "account_noise_ratio",
        "ticket_numbers",
    )
