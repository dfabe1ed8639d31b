"""Pairs of similar sets, found by the rare items they share.

Two sets whose common items are at least a share s of all their items have an item in common
among the first (1 - s) * size + 1 of each, in any order that all sets follow. Ordered from rare
to frequent, those items are rare, so only sets that share a rare item meet, and their
items are then compared in full. No similar pair is missed.

Where only the groups count, not the pairs, :func:`linked_sets` compares sets tile by tile inside
the tasks and passes on no more links than there are sets, however many of them are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.components import join_labels
from ticketlens.session import kept

#: Most sets of one part; a task compares two parts at a time.
TILE = 2048
_ROWS, _COLUMNS = 512, 2048


def _first_items(items: str, share: Fraction) -> Column:
    """Those of the ordered ``items`` among which similar sets have one in common."""
    size = F.size(items)
    least_shared = F.floor((size * share.numerator + share.denominator - 1) / share.denominator).cast("int")
    return F.slice(items, 1, size - least_shared + 1)


def _rare_items(sets: DataFrame, counts: DataFrame, keys: list[str], share: Fraction) -> DataFrame:
    """``(keys, id, size, item)``: the items by which a set can be found."""
    items = sets.select("id", F.explode("items").alias("item")).join(counts, "item")
    in_order = items.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("sets", "item"))).alias("items"))
    found = in_order.select("id", F.size("items").alias("size"), F.explode(_first_items("items", share)).alias("rare"))
    return found.join(sets.select("id", *keys), "id").select(*keys, "id", "size", F.col("rare.item").alias("item"))


def similar_sets(left: DataFrame, right: DataFrame, keys: list[str], share: Fraction) -> DataFrame:
    """``(left_id, right_id, shared, left_size, right_size)`` of sets with equal ``keys`` that have at least ``share``
    of their items in common.

    Both sides hold one row per ``id`` with ``keys`` and ``items``, an array without nulls or repeats.
    Empty sets are similar to none.
    """
    sides = [kept(side.select("id", *keys, "items"), "sets") for side in (left, right)]
    listed = [side.select(F.explode("items").alias("item")) for side in sides]
    counts = kept(listed[0].unionByName(listed[1]).groupBy("item").agg(F.count(F.lit(1)).alias("sets")), "item-counts")
    a, b = (
        _rare_items(side, counts, keys, share).withColumnsRenamed({"id": f"{name}_id", "size": f"{name}_size"})
        for side, name in zip(sides, ("left", "right"))
    )
    smaller, larger = F.least("left_size", "right_size"), F.greatest("left_size", "right_size")
    met = a.join(b, [*keys, "item"]).where(smaller * share.denominator >= larger * share.numerator)
    pairs = met.select("left_id", "right_id", "left_size", "right_size").distinct()
    for side, name in zip(sides, ("left", "right")):
        pairs = pairs.join(side.select(F.col("id").alias(f"{name}_id"), F.col("items").alias(f"{name}_items")), f"{name}_id")
    shared = F.size(F.array_intersect("left_items", "right_items")).cast("long")
    total = F.col("left_size") + F.col("right_size") - F.col("shared")
    return (
        pairs.withColumn("shared", shared)
        .where(F.col("shared") * share.denominator >= total * share.numerator)
        .select("left_id", "right_id", "shared", "left_size", "right_size")
    )


def linked_rows(sets: list[np.ndarray], share: Fraction) -> np.ndarray:
    """Per set the smallest row of those that similar sets connect it with, itself included."""
    sizes = np.array([len(items) for items in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    _, column, holders = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    shared_columns = np.cumsum(holders > 1)
    held = holders[column] > 1
    has = np.zeros((len(sets), shared_columns[-1]), np.bool_)
    has[np.repeat(np.arange(len(sets)), sizes)[held], shared_columns[column[held]] - 1] = True
    label = np.arange(len(sets))
    for start in range(0, len(sets), _ROWS):
        rows = slice(start, start + _ROWS)
        # larger sets than these have too many items of their own
        others = slice(start, np.searchsorted(sizes * share.numerator, sizes[rows][-1] * share.denominator, "right"))
        shared = np.zeros((len(sizes[rows]), others.stop - start), np.float32)
        for at in range(0, has.shape[1], _COLUMNS):
            part = has[start : others.stop, at : at + _COLUMNS].astype(np.float32)
            shared += part[:_ROWS] @ part.T
        both = sizes[rows, None] + sizes[None, others]
        similar = shared * (share.numerator + share.denominator) >= both * share.numerator
        a, b = np.nonzero(similar & (label[rows, None] != label[None, others]))
        label = join_labels(label, a + start, b + start)
    smallest = np.full(len(sets), len(sets))
    np.minimum.at(smallest, label, order)
    found = np.empty(len(sets), np.int64)
    found[order] = smallest[label]
    return found


def _tiles(sets: DataFrame, keys: list[str], share: Fraction) -> DataFrame:
    """``(tile, id, codes)``: sets that may be similar have a tile in common, and no tile has more than two parts."""
    crowds = sets.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    few = sets.join(crowds.where((F.col("n") > 1) & (F.col("n") <= TILE)), keys).select(F.xxhash64(*keys).alias("tile"), "id", "codes")
    many = sets.join(crowds.where(F.col("n") > TILE), keys).select("id", F.explode("codes").alias("code"))
    counts = many.groupBy("code").agg(F.count(F.lit(1)).alias("sets"))
    in_order = many.join(counts, "code").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("sets", "code"))).alias("codes"))
    found = kept(in_order.select("id", F.col("codes.code").alias("codes"), F.explode(_first_items("codes", share)).alias("rare")), "rare-items")
    sharing = found.groupBy("rare.code").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TILE)
    part = F.pmod(F.xxhash64("id"), parts)
    met = (
        found.withColumn("code", F.col("rare.code"))
        .join(sharing, "code")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select(F.xxhash64("code", F.least("part", "other"), F.greatest("part", "other")).alias("tile"), "id", "codes")
    )
    return few.unionByName(met)


def linked_sets(sets: DataFrame, keys: list[str], share: Fraction) -> DataFrame:
    """``(node, item)`` ids that connect all sets with equal ``keys`` and at least ``share`` of their items in common.

    ``sets`` is as for :func:`similar_sets`. Sets that are linked through others may have no row of their own.
    """
    # an item's code depends on the keys, so sets with other keys have none in common
    codes = F.transform("items", lambda item: F.xxhash64(item, *keys)).alias("codes")
    coded = kept(sets.where(F.size("items") > 0).select("id", *keys, codes), "sets")

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        ids, codes = rows["id"].to_numpy(), rows["codes"].to_numpy()
        ends = [*np.flatnonzero(np.diff(rows["tile"].to_numpy())) + 1, len(rows)]
        first = np.concatenate([start + linked_rows(list(codes[start:end]), share) for start, end in zip([0, *ends], ends)])
        joined = np.flatnonzero(first != np.arange(len(rows)))
        return pd.DataFrame({"node": ids[joined], "item": ids[first[joined]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            if not len(rows):
                continue
            open_tile = rows["tile"] == rows["tile"].iloc[-1]  # its other rows may come with the next batch
            rest = rows[open_tile]
            if not open_tile.all():
                yield linked(rows[~open_tile])
        if rest is not None and len(rest):
            yield linked(rest)

    kind = sets.schema["id"].dataType.simpleString()
    tiles = _tiles(coded, keys, share).repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInPandas(compare, f"node {kind}, item {kind}").distinct()
