"""Export ingest: header checks, cell cleaning, noise filtering and first-wins
classification of every export line against the ticket store.

One classification pass labels each export line with the first reason that
applies (``bad_header``, ``noise``, ``no_key``, ``stored``, ``duplicate``) or
``added``. Per-file reports, the quarantine table, the rows to append and the
merged last-wins view all derive from it.

Scale notes: the first copy of a ticket is found by a ``min(struct(load order))``
aggregate, which combines map-side, so a ticket number repeated across a third of
all rows still costs one partial row per task; the store is only probed for the
keys of the batch being loaded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.numeric import lenient_double
from ticketlens.functions.text import null_if_missing, strip_space
from ticketlens.functions.timeparse import lenient_timestamp

# Required export header names, in canonical order, and the column each fills.
REQUIRED_HEADERS = [
    ("Ticket Number", "ticket_number"),
    ("Title", "title"),
    ("Description", "description"),
    ("Account", "account"),
    ("Resources", "resources"),
    ("Status", "status"),
    ("Created", "created"),
    ("Total Hours Worked", "total_hours_worked"),
    ("Billed Hours", "billed_hours"),
    ("Sub-Issue Type", "sub_issue_type"),
    ("Issue Type", "issue_type"),
]

# Noise excluded on import: issue types and sub-issue types, matched exactly.
EXCLUDED_ISSUE_TYPES = ["Email"]
EXCLUDED_SUB_ISSUE_TYPES = ["PHISH"]

LOAD_ORDER = ["import_batch", "arg_position", "line_no"]

CLEAN_COLUMNS = [
    "ticket_number",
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

STORE_COLUMNS = CLEAN_COLUMNS + ["imported_at"]

# Reasons an export line adds no ticket, in the order they are tested.
BAD_HEADER, NOISE, NO_KEY, STORED, DUPLICATE, ADDED = (
    "bad_header",
    "noise",
    "no_key",
    "stored",
    "duplicate",
    "added",
)


def header_check(export_files: DataFrame) -> DataFrame:
    """Per file: required names missing from its header (canonical order), extra
    names (header order), and ``ok``. Names are the stripped comma-separated parts;
    a leading byte-order mark is not part of a name."""
    header = F.regexp_replace(F.col("header_line"), r"^\x{FEFF}", "")
    names = F.transform(F.split(header, ",", -1), lambda n: strip_space(n))
    required = F.array(*[F.lit(h) for h, _ in REQUIRED_HEADERS])
    return (
        export_files.withColumn("_names", names)
        .select(
            "file_name",
            F.filter(required, lambda r: ~F.array_contains(F.col("_names"), r)).alias("missing_columns"),
            F.filter(F.col("_names"), lambda n: ~F.array_contains(required, n)).alias("extra_columns"),
        )
        .withColumn("ok", F.size("missing_columns") == 0)
    )


def files_with_order(export_files: DataFrame) -> DataFrame:
    """The file manifest with its header verdict and load order."""
    checked = header_check(export_files)
    return export_files.select("file_name", "import_batch", "arg_position").join(checked, "file_name")


def clean_cells(rows: DataFrame) -> DataFrame:
    """Typed, cleaned ticket columns from raw export cells (other columns kept).

    Missing-value tokens become null; text fields default to ``''`` (account to
    ``Unknown``) and are stripped; ``created`` parses leniently; hours fall back to 0.0.
    Token nulling is its own projection, so the later steps reference plain
    columns and the generated code stays small.
    """
    raw_names = [src for _, src in REQUIRED_HEADERS]
    keep = [c for c in rows.columns if c not in raw_names and c != "queue"]
    tokened = rows.select(*keep, *[null_if_missing(F.col(c)).alias(c) for c in raw_names])
    text = {
        c: strip_space(F.coalesce(F.col(c), F.lit("")))
        for c in ["title", "description", "resources", "sub_issue_type", "issue_type"]
    }
    cleaned = {
        "ticket_number": F.col("ticket_number"),
        "title": text["title"],
        "description": text["description"],
        "account": strip_space(F.coalesce(F.col("account"), F.lit("Unknown"))),
        "resources": text["resources"],
        "status": F.col("status"),
        "created": lenient_timestamp(F.col("created")),
        "total_hours": lenient_double(F.col("total_hours_worked")),
        "billed_hours": lenient_double(F.col("billed_hours")),
        "sub_issue_type": text["sub_issue_type"],
        "issue_type": text["issue_type"],
    }
    return tokened.select(*keep, *[expr.alias(name) for name, expr in cleaned.items()])


def is_noise(
    issue_types: Iterable[str] = EXCLUDED_ISSUE_TYPES, sub_issue_types: Iterable[str] = EXCLUDED_SUB_ISSUE_TYPES
) -> Column:
    """Cleaned issue type or sub-issue type in its exclusion list; either alone suffices."""
    issue_types, sub_issue_types = list(issue_types), list(sub_issue_types)
    cond = F.lit(False)
    if issue_types:
        cond = cond | F.col("issue_type").isin(issue_types)
    if sub_issue_types:
        cond = cond | F.col("sub_issue_type").isin(sub_issue_types)
    return cond


def lines_in_load_order(export_files: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Every export line with its file's load order and header verdict, cleaned.

    ``(file_name, line_no)`` identifies a line, and ``export_rows`` holds no line twice."""
    files = files_with_order(export_files).select("file_name", "import_batch", "arg_position", "ok")
    lines = export_rows.withColumnRenamed("ticket_number", "_raw_key")
    lines = lines.withColumn("ticket_number", F.col("_raw_key"))
    return clean_cells(lines.join(files, "file_name"))


def classify(
    lines: DataFrame,
    store: DataFrame,
    issue_types: Iterable[str] = EXCLUDED_ISSUE_TYPES,
    sub_issue_types: Iterable[str] = EXCLUDED_SUB_ISSUE_TYPES,
) -> DataFrame:
    """Label every cleaned export line with its import ``outcome``.

    ``stored``: the key is already in ``store``; ``duplicate``: an earlier loaded
    line carries the key; ``added``: the first loaded line of a new key.

    One aggregate gives each loaded key its first line (``min`` of a load-order
    struct, combined map-side); the store's keys are matched against those keys
    only; one join back labels every line. A key repeated across a third of all
    lines is a skewed join on one side only, which AQE splits. Lines that are labelled
    beforehand match nothing and are spread evenly, whatever their key.
    """
    base = F.when(~F.col("ok"), F.lit(BAD_HEADER)).when(
        is_noise(issue_types, sub_issue_types), F.lit(NOISE)
    ).when(F.col("ticket_number").isNull(), F.lit(NO_KEY))
    spread = F.when(F.col("_pre").isNotNull(), F.xxhash64("file_name", "line_no").bitwiseOR(F.lit(1))).otherwise(F.lit(0))
    staged = lines.withColumn("_pre", base).withColumn("_spread", spread)
    per_key = (
        staged.where(F.col("_pre").isNull())
        .groupBy("ticket_number")
        .agg(F.min(F.struct(*LOAD_ORDER, "file_name")).alias("_w"))
    )
    stored_keys = (
        store.select("ticket_number")
        .join(per_key.select("ticket_number"), "ticket_number", "left_semi")
        .withColumn("_stored", F.lit(True))
    )
    keys = per_key.join(stored_keys, "ticket_number", "left").withColumn("_spread", F.lit(0).cast("long"))
    first = (F.col("file_name") == F.col("_w.file_name")) & (F.col("line_no") == F.col("_w.line_no"))
    outcome = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(F.coalesce(F.col("_stored"), F.lit(False)), F.lit(STORED))
        .when(first, F.lit(ADDED))
        .otherwise(F.lit(DUPLICATE))
    )
    return (
        staged.join(keys, ["ticket_number", "_spread"], "left")
        .withColumn("outcome", outcome)
        .drop("_pre", "_stored", "_w", "_spread")
    )


def file_report(export_files: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per file: status, new, skipped and rejected counts, missing names on error."""
    counts = classified.groupBy("file_name").agg(
        F.count_if(F.col("outcome") == ADDED).alias("new_tickets"),
        F.count_if(F.col("outcome").isin(STORED, DUPLICATE)).alias("skipped"),
        F.count_if(F.col("outcome") == NO_KEY).alias("rejected"),
    )
    checked = header_check(export_files)
    zero = F.lit(0).cast("long")
    return checked.join(counts, "file_name", "left").select(
        "file_name",
        F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(F.col("ok"), F.coalesce("new_tickets", zero)).otherwise(zero).alias("new_tickets"),
        F.when(F.col("ok"), F.coalesce("skipped", zero)).otherwise(zero).alias("skipped"),
        F.when(F.col("ok"), F.coalesce("rejected", zero)).otherwise(zero).alias("rejected"),
        F.when(F.col("ok"), F.lit(None).cast("string"))
        .otherwise(F.array_join("missing_columns", ","))
        .alias("error"),
    )


def store_rows(added: DataFrame, imported_at: Column) -> DataFrame:
    """Rows to append to the store, stamped with the run's time."""
    return added.select(*CLEAN_COLUMNS, imported_at.cast("timestamp").alias("imported_at"))


def last_wins(lines: DataFrame) -> DataFrame:
    """One row per key: the values of its last line in load order (skew-safe ``max`` of a struct)."""
    cols = [c for c in ["file_name", "line_no", *CLEAN_COLUMNS] if c != "ticket_number"]
    latest = lines.groupBy("ticket_number").agg(
        F.max(F.struct("import_batch", "arg_position", "line_no", *[F.col(c).alias(f"v_{c}") for c in cols])).alias("_l")
    )
    return latest.select("ticket_number", *[F.col(f"_l.v_{c}").alias(c) for c in cols])
