"""When a scope's ticket volume changed: a likelihood-ratio scan over its weekly counts.

Splitting n tickets of W weeks into a in the first w weeks and b in the rest gains
``a ln(a/w) + b ln(b/(W-w)) - n ln(n/W)`` over one steady rate. Between two weeks with tickets
a and b stay the same and the gain is a convex function of w, so its greatest value
lies right before or right after a week with tickets: no other split needs a look.
A scope thus costs two rows per week with tickets, however many it has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ticketlens.operators.detect import MULTIPLE
from ticketlens.operators.window import ntz_literal

#: Gains that differ by no more than this count as equal.
EQUAL = 1e-6


def weekly_counts(tickets: DataFrame, as_of: date) -> DataFrame:
    """``(account, issue_type, week, n, weeks)`` of tickets created before ``as_of``, per issue and per account.

    Weeks count from 0, the one of the earliest ticket, and the last ends at ``as_of``; there are ``weeks`` in all."""
    ago = F.floor((F.date_diff(F.lit(as_of), F.to_date("created")) - 1) / 7)
    dated = tickets.where(F.col("created") < ntz_literal(as_of)).select("account", "issue_type", ago.alias("ago"))
    weeks = dated.agg(F.max("ago") + 1).scalar()
    issues = dated.groupBy("account", "issue_type", "ago").agg(F.count(F.lit(1)).alias("n"))
    accounts = issues.groupBy("account", F.lit(MULTIPLE).alias("issue_type"), "ago").agg(F.sum("n").alias("n"))
    scopes = issues.where(~F.col("issue_type").isin("", MULTIPLE)).unionByName(accounts)
    counts = scopes.withColumn("weeks", weeks)
    return counts.select("account", "issue_type", (F.col("weeks") - 1 - F.col("ago")).alias("week"), "n", "weeks")


def _spread(tickets: Column, weeks: Column) -> Column:
    return F.when(tickets > 0, tickets * F.ln(tickets / weeks)).otherwise(0.0)


def change_points(counts: DataFrame, as_of: date) -> DataFrame:
    """Per scope of ``weekly_counts`` the split that gains most, the earliest of equals; steady scopes have none."""
    scope = W.partitionBy("account", "issue_type")
    so_far = F.sum("n").over(scope.orderBy("week"))
    placed = counts.withColumns({"after": so_far, "total": F.sum("n").over(scope)})
    splits = F.array(
        F.struct(F.col("week").alias("w"), (F.col("after") - F.col("n")).alias("a")),
        F.struct((F.col("week") + 1).alias("w"), F.col("after").alias("a")),
    )
    tried = placed.select("account", "issue_type", "total", "weeks", F.explode(splits).alias("s")).where("s.w > 0 and s.w < weeks")
    a, b, w, rest = F.col("s.a"), F.col("total") - F.col("s.a"), F.col("s.w"), F.col("weeks") - F.col("s.w")
    strength = _spread(a, w) + _spread(b, rest) - _spread(F.col("total"), F.col("weeks"))
    found = tried.select(
        "account", "issue_type", F.struct(w.alias("w"), strength.alias("strength"), (a / w).alias("before"), (b / rest).alias("after"), rest.alias("rest")).alias("split")
    )
    # at most two splits a week, so the list of a scope is short
    best = found.groupBy("account", "issue_type").agg(F.max("split.strength").alias("greatest"), F.collect_list("split").alias("splits"))
    first = F.array_min(F.filter("splits", lambda s: s["strength"] >= F.col("greatest") - EQUAL))
    return best.where(F.col("greatest") > EQUAL).withColumn("split", first).select(
        "account",
        "issue_type",
        F.date_sub(F.lit(as_of), (F.col("split.rest") * 7).cast("int")).alias("change_week"),
        F.col("split.strength").alias("strength"),
        F.col("split.before").alias("before_rate"),
        F.col("split.after").alias("after_rate"),
    )
