"""Totals of everything that happened before given moments, by key.

Joining each moment with all earlier events of its key would multiply a busy key's
rows. Here the events of each key and day are combined first, carried over to the later
days, and only events and moments of one key and day are then put in order, so a
task's share of work is bounded by a day of a key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def before_moments(
    events: DataFrame,
    moments: DataFrame,
    keys: list[str],
    at: str,
    value: str,
    combine: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """``moments`` with ``value``: that of all events with equal ``keys`` strictly before ``at``.

    ``combine`` is an aggregate that also merges its own results, such as sum or max; without
    earlier events ``value`` is null. Null keys equal each other.
    """
    # at one moment, what earlier days left comes first, then the moment, then the events
    carried, moment, event = 0, 1, 2
    rows = events.select(*keys, at, value, F.lit(event).alias("_kind")).unionByName(
        moments.select(*keys, at, F.struct(*moments.columns).alias("_moment"), F.lit(moment).alias("_kind")),
        allowMissingColumns=True,
    )
    day = F.date_trunc("day", F.col(at))
    days = rows.groupBy(*keys, day.alias(at)).agg(combine(F.col(value)).alias(value))
    earlier_days = Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    left = days.withColumn(value, combine(F.col(value)).over(earlier_days)).withColumn("_kind", F.lit(carried))
    so_far = Window.partitionBy(*keys, day).orderBy(at, "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.unionByName(left, allowMissingColumns=True)
        .withColumn(value, combine(F.col(value)).over(so_far))
        .where(F.col("_kind") == moment)
        .select("_moment.*", value)
    )
