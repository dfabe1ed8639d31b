"""Evidence for a prompt: a representative sample of each pattern's tickets, the
evidence lines they produce, and the prompt text itself.

The sample takes the longest description of each sub-issue first, then the
longest of the rest, up to ``k``. It is computed without ever sorting a whole
pattern in one task: the first ticket of every (pattern, sub-issue) is a
``min`` of an ordering struct (combined map-side), the top ``k`` of each pattern
is a ``row_number() <= k`` filter (which Spark turns into a partial group limit
before the shuffle), and only those at most ``2k`` candidates per pattern are
ordered. That is exact: at most ``s`` of the top ``k`` are firsts, so the top
``k - s`` non-firsts are always among them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.text import one_line_excerpt
from ticketlens.operators.detect import PATTERN_KEY

SAMPLE_SIZE = 15


def _preference() -> Column:
    """Ascending order of preference: longest description, earliest created (undated last), number."""
    return F.struct(
        (-F.col("description_length")).alias("neg_len"),
        F.col("created").isNull().alias("undated"),
        F.col("created").alias("created"),
        F.col("ticket_number").alias("ticket_number"),
    )


def representative_sample(members: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """Up to ``k`` picks per pattern: ``pick``, ``ticket_number``, ``sub_issue_type``, ``is_first``.

    ``members`` needs the pattern key, ticket_number, created, sub_issue_type and description_length.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    ranked = members.select(*PATTERN_KEY, "ticket_number", "sub_issue_type", _preference().alias("_o"))
    firsts = ranked.groupBy(*PATTERN_KEY, "sub_issue_type").agg(F.min("_o").alias("_o")).select(
        *PATTERN_KEY, "sub_issue_type", "_o", F.col("_o.ticket_number").alias("ticket_number"), F.lit(True).alias("is_first")
    )
    per_pattern = Window.partitionBy(*PATTERN_KEY).orderBy("_o")
    top_firsts = firsts.withColumn("_r", F.row_number().over(per_pattern)).where(F.col("_r") <= k).drop("_r")
    top_any = ranked.withColumn("_r", F.row_number().over(per_pattern)).where(F.col("_r") <= k).drop("_r")
    flagged = top_any.join(
        top_firsts.select(*PATTERN_KEY, "ticket_number", "is_first"), [*PATTERN_KEY, "ticket_number"], "left"
    ).select(*PATTERN_KEY, "ticket_number", "sub_issue_type", "_o", F.coalesce("is_first", F.lit(False)).alias("is_first"))
    candidates = flagged.unionByName(
        top_firsts.select(*PATTERN_KEY, "ticket_number", "sub_issue_type", "_o", "is_first")
    ).dropDuplicates([*PATTERN_KEY, "ticket_number"])
    final_order = Window.partitionBy(*PATTERN_KEY).orderBy(F.col("is_first").desc(), F.col("_o").asc())
    return (
        candidates.withColumn("pick", F.row_number().over(final_order).cast("int"))
        .where(F.col("pick") <= k)
        .select(*PATTERN_KEY, "pick", "ticket_number", "sub_issue_type", "is_first")
    )


def evidence_lines(sample: DataFrame, tickets: DataFrame, patterns: DataFrame) -> DataFrame:
    """The sample with title, categories, a one-line description excerpt and ``p of n``.

    Texts come from ``tickets`` for the sampled ones alone."""
    details = tickets.select("ticket_number", "title", "issue_type", one_line_excerpt("description").alias("excerpt"))
    sizes = sample.groupBy(*PATTERN_KEY).agg(F.count(F.lit(1)).alias("_p"))
    joined = (
        sample.join(details, "ticket_number")
        .join(sizes, PATTERN_KEY)
        .join(patterns.select(*PATTERN_KEY, "ticket_count"), PATTERN_KEY)
    )
    return joined.select(
        *PATTERN_KEY,
        "pick",
        "ticket_number",
        "title",
        "issue_type",
        "sub_issue_type",
        "excerpt",
        F.concat(F.col("_p").cast("string"), F.lit(" of "), F.col("ticket_count").cast("string")).alias("shown"),
    )


#: What a reply holds: the choices of a field, or its kind.
REPLY_FIELDS = {
    "pattern_summary": "text",
    "root_cause": "text",
    "recommendation_type": ["automation", "training", "process_change", "sales_opportunity"],
    "recommended_action": "text",
    "estimated_monthly_tickets_prevented": "integer",
    "priority": ["high", "medium", "low"],
}
SYSTEM_PROMPT = (
    "The user sends facts about a group of support tickets as JSON. Say how to prevent such tickets. "
    f"Reply with JSON in this form, lists being choices: {json.dumps(REPLY_FIELDS)}"
)


def evidence_block(lines: DataFrame) -> DataFrame:
    """Per pattern: its sampled tickets as one array, in pick order."""
    ticket = F.struct("pick", "ticket_number", "title", "issue_type", "sub_issue_type", "excerpt")
    return lines.groupBy(*PATTERN_KEY).agg(
        F.first("shown").alias("shown"),
        F.transform(F.array_sort(F.collect_list(ticket)), lambda t: t.dropFields("pick")).alias("evidence"),
    )


def prompt_text(rows: DataFrame) -> Column:
    """A pattern's facts as one JSON document; facts that a pattern lacks are left out."""
    facts = {
        "pattern": ["pattern_type", "account", "issue_type", "contact", "burst_date"],
        "size": ["ticket_count", "account_noise_ratio", "unique_contacts", "recurrence_rate", "cluster_age_days"],
        "history": ["all_time_count", "first_seen", "trend_label"],
        "sample": ["shown", "evidence"],
    }
    groups = [F.struct(*[c for c in names if c in rows.columns]).alias(name) for name, names in facts.items() if set(names) & set(rows.columns)]
    breakdown = F.map_from_entries(F.transform("breakdown", lambda b: F.struct(b["label"], b["n"])))
    return F.to_json(F.struct(*groups, breakdown.alias("breakdown")))
