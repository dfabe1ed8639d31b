"""Pattern detection: recurring issues, repeat contacts and same-day bursts.

All three detectors run in one pass. Every window ticket is exploded into the
pattern keys it can join (its issue type, its primary technician, its calendar
day), and a single ``groupBy`` over ``(pattern_type, account, group_key)``
computes every cluster's statistics. That is one shuffle for all detectors, with
map-side partial aggregation, so an account holding a third of all rows costs
one partial row per map task rather than one overloaded reducer.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ticketlens.functions.numeric import round_half_even
from ticketlens.functions.text import primary_contact

RECURRING = "recurring_issue"
REPEAT = "repeat_contact"
BURST = "same_day_burst"
DETECTORS = (RECURRING, REPEAT, BURST)

# Smallest cluster each detector reports.
MIN_SIZE = {RECURRING: 2, REPEAT: 2, BURST: 3}

# issue_type shown for patterns that span several issue types
MULTIPLE = "(multiple)"

PATTERN_KEY = ["pattern_type", "account", "group_key"]

PATTERN_COLUMNS = [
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
]


def detector_order(pattern_type: Column | str = "pattern_type") -> Column:
    """0, 1, 2 for recurring, repeat, burst: the order detectors report in."""
    c = F.col(pattern_type) if isinstance(pattern_type, str) else pattern_type
    return F.when(c == RECURRING, 0).when(c == REPEAT, 1).when(c == BURST, 2).otherwise(3)


def with_contact(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("contact", primary_contact("resources"))


def keyed_members(
    tickets: DataFrame, detectors: Iterable[str] = DETECTORS, extra: Iterable[str] = ()
) -> DataFrame:
    """One row per (ticket, pattern key it joins): ``pattern_type, account, group_key``
    plus ``ticket_number, resources, created`` and any ``extra`` columns.

    Blank issue types and blank contacts join no pattern; undated tickets join no burst.
    """
    detectors = tuple(detectors)
    t = tickets
    if REPEAT in detectors:
        t = with_contact(t)
    options = []
    if RECURRING in detectors:
        options.append(
            F.when(
                F.col("issue_type") != "",
                F.struct(F.lit(RECURRING).alias("pattern_type"), F.col("issue_type").alias("group_key")),
            )
        )
    if REPEAT in detectors:
        options.append(
            F.when(
                F.col("contact") != "",
                F.struct(F.lit(REPEAT).alias("pattern_type"), F.col("contact").alias("group_key")),
            )
        )
    if BURST in detectors:
        options.append(
            F.when(
                F.col("created").isNotNull(),
                F.struct(
                    F.lit(BURST).alias("pattern_type"),
                    F.date_format(F.col("created"), "yyyy-MM-dd").alias("group_key"),
                ),
            )
        )
    keys = F.filter(F.array(*options), lambda k: k.isNotNull())
    carried = ["account", "ticket_number", "resources", "created", *extra]
    carried = list(dict.fromkeys(carried))
    return t.select(*carried, F.explode(keys).alias("_k")).select(
        F.col("_k.pattern_type").alias("pattern_type"),
        "account",
        F.col("_k.group_key").alias("group_key"),
        *[c for c in carried if c != "account"],
    )


def account_totals(tickets: DataFrame) -> DataFrame:
    """Tickets per account over the whole input, undated and unkeyed ones included."""
    return tickets.groupBy("account").agg(F.count(F.lit(1)).alias("account_tickets"))


def large_enough(min_size: Mapping[str, int]) -> Column:
    """Whether a cluster has the least size of its detector; detectors not named never do."""
    cond = None
    for ptype, n in min_size.items():
        term = (F.col("pattern_type") == ptype) & (F.col("ticket_count") >= n)
        cond = term if cond is None else (cond | term)
    return cond


def cluster_statistics(keyed: DataFrame, totals: DataFrame, min_size: Mapping[str, int]) -> DataFrame:
    """Size, contact spread, age, weekly rate and account share of every kept cluster.

    A cluster without any dated ticket has neither an age nor a rate."""
    grouped = keyed.groupBy(*PATTERN_KEY).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_distinct("resources").alias("unique_contacts"),
        F.min("created").alias("_first"),
        F.max("created").alias("_last"),
    )
    kept = grouped.where(large_enough(min_size))
    age = F.timestamp_diff("DAY", F.col("_first"), F.col("_last"))
    weeks = F.greatest(F.col("cluster_age_days"), F.lit(1)).cast("double") / F.lit(7.0)
    share = F.col("ticket_count").cast("double") / F.greatest(F.col("account_tickets"), F.lit(1)).cast("double")
    ptype = F.col("pattern_type")
    return (
        kept.join(totals, "account", "left")
        .withColumn("cluster_age_days", age)
        .select(
            "pattern_type",
            "account",
            "group_key",
            F.when(ptype == RECURRING, F.col("group_key")).otherwise(F.lit(MULTIPLE)).alias("issue_type"),
            F.when(ptype == REPEAT, F.col("group_key")).alias("contact"),
            F.when(ptype == BURST, F.to_date("group_key")).alias("burst_date"),
            "ticket_count",
            "unique_contacts",
            "cluster_age_days",
            F.when(
                F.col("cluster_age_days").isNotNull(), round_half_even(F.col("ticket_count").cast("double") / weeks, 2)
            ).alias("recurrence_rate"),
            round_half_even(share, 3).alias("account_noise_ratio"),
        )
    )


def detect_patterns(
    window_tickets: DataFrame,
    detectors: Iterable[str] = DETECTORS,
    min_size: Mapping[str, int] | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """All patterns of the chosen detectors over the given (already windowed) tickets.

    Account shares use every input ticket of the account, so pass the whole window.
    ``totals(account, account_tickets)`` saves counting them again.
    """
    detectors = tuple(detectors)
    sizes = {d: (min_size or MIN_SIZE).get(d, MIN_SIZE[d]) for d in detectors}
    keyed = keyed_members(window_tickets, detectors)
    return cluster_statistics(keyed, account_totals(window_tickets) if totals is None else totals, sizes)


def pattern_members(
    window_tickets: DataFrame,
    patterns: DataFrame,
    columns: Iterable[str] = ("created", "sub_issue_type", "issue_type"),
    detectors: Iterable[str] = DETECTORS,
) -> DataFrame:
    """Member tickets of each pattern: the pattern key, ``ticket_number`` and ``columns``.

    A semi-join on the pattern key; AQE splits a hot key's partition on the big side.    """
    columns = [c for c in columns if c not in ("ticket_number",)]
    keyed = keyed_members(window_tickets, detectors, extra=columns)
    return keyed.join(patterns.select(*PATTERN_KEY), PATTERN_KEY, "left_semi").select(*PATTERN_KEY, "ticket_number", *columns)


def pattern_breakdown(members: DataFrame) -> DataFrame:
    """Histogram of each pattern's members by sub-issue (recurring) or issue type (others),
    with ``pos``, the label's place by count descending, then label."""
    label = F.when(F.col("pattern_type") == RECURRING, F.col("sub_issue_type")).otherwise(F.col("issue_type"))
    counts = members.groupBy(*PATTERN_KEY, label.alias("label")).agg(F.count(F.lit(1)).alias("n"))
    order = W.partitionBy(*PATTERN_KEY).orderBy(F.col("n").desc(), F.col("label").asc())
    return counts.withColumn("pos", F.row_number().over(order))


def breakdown_arrays(breakdown: DataFrame) -> DataFrame:
    """One row per pattern with ``breakdown`` as ``array<struct<label, n>>`` in ``pos`` order."""
    return breakdown.groupBy(*PATTERN_KEY).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "label", "n"))),
            lambda s: F.struct(s["label"].alias("label"), s["n"].alias("n")),
        ).alias("breakdown")
    )
