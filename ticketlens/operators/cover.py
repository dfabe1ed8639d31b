"""Which patterns explain the most tickets, each ticket counted once.

Greedy coverage takes the pattern with the most tickets that no earlier one has, again and
again. A pattern that comes before all patterns it shares open tickets with keeps that place
whatever is taken elsewhere, so all such patterns are taken in one round. What a greedy run
would take one by one takes a few rounds; sorting the taken patterns restores its order.

Per round, one aggregate counts each pattern's open tickets, and one compares the few patterns
of each ticket (one per detector at most). The driver only learns whether tickets are left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.detect import PATTERN_KEY, detector_order
from ticketlens.operators.ordering import rank_rows
from ticketlens.session import kept


def greedy_cover(members: DataFrame) -> DataFrame:
    """``(pos, pattern key, added, covered)`` of ``members(pattern key, ticket_number)`` in greedy order.

    ``added`` counts a pattern's tickets that no earlier one has, ``covered`` all tickets up to there.
    Ties go by detector order, account and group key. Patterns that add nothing are left out.
    """
    pattern = F.struct(detector_order().alias("detector"), "account", "group_key", "pattern_type")
    open_tickets = kept(members.select(pattern.alias("pattern"), "ticket_number").distinct(), "cover")
    taken = []
    while open_tickets.limit(1).count():
        sizes = open_tickets.groupBy("pattern").agg(F.count(F.lit(1)).alias("added"))
        place = F.struct((-F.col("added")).alias("order"), "pattern")
        rivals = open_tickets.join(sizes, "pattern").groupBy("ticket_number").agg(F.collect_list(place).alias("places"))
        compared = kept(rivals.withColumn("first", F.array_min("places")), "cover-places")
        leads = compared.select(F.explode("places").alias("place"), "first").groupBy("place")
        won = kept(leads.agg(F.bool_and(F.col("place") == F.col("first")).alias("won")).where("won").select("place"), "cover-taken")
        taken.append(won)
        rest = compared.join(won.withColumnRenamed("place", "first"), "first", "left_anti")
        open_tickets = kept(rest.select(F.explode("places.pattern").alias("pattern"), "ticket_number"), "cover")
    if not taken:
        return members.select(F.lit(0).alias("pos"), *PATTERN_KEY, *[F.lit(0).cast("long").alias(c) for c in ("added", "covered")]).limit(0)
    rows = reduce(DataFrame.unionByName, taken).select((-F.col("place.order")).alias("added"), "place.pattern.*")
    ranked = rank_rows(rows, [F.desc("added"), *map(F.asc, ("detector", "account", "group_key"))], "pos")
    # sizes repeat: n tickets allow fewer than 2 * sqrt(n) different ones, so this window stays small
    larger = Window.orderBy(F.desc("added")).rowsBetween(Window.unboundedPreceding, -1)
    steps = ranked.groupBy("added").agg(F.min("pos").alias("first"), F.sum("added").alias("tickets"))
    steps = steps.select("added", "first", F.coalesce(F.sum("tickets").over(larger), F.lit(0)).alias("before"))
    covered = F.col("before") + (F.col("pos") - F.col("first") + 1) * F.col("added")
    return ranked.join(steps, "added").select("pos", *PATTERN_KEY, "added", covered.alias("covered"))
