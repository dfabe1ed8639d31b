"""Near-duplicate documents by SimHash fingerprints and tiled exact comparison.

A text becomes lower-case (A-Z) words, overlapping word shingles and one 64-bit
fingerprint whose bits are the majority votes of the shingle hashes. Fingerprints
that differ in at most ``radius`` bits are linked, and linked documents form groups.

Fingerprints within the radius agree on at least ``PARTS - radius`` of ``PARTS`` bit
ranges, so distinct fingerprints are dealt out by every such choice of ranges. Inside
one bucket they are cut into tiles by population count; tiles whose counts lie further
apart than the radius never meet, all others are compared in full with exclusive-or and
bit counts. A crowded bucket is split into parts and every pair of parts is a task's
work of its own, so no link is lost and no task holds more than two tiles. A tile pair
reports a spanning forest of its links rather than all pairs.

A text with fewer words than a shingle counts as one shingle; null, empty and blank
texts have fingerprint zero and link like any other. Equal texts always share a group.
Rows without an id name no group; they get that of their fingerprint, or null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.common import written
from ticketlens.operators.components import components, join_labels

PARTS = 5
#: Most fingerprints of one bucket part; a task compares two of them at a time.
TILE = 1024
HASH_SEED = 42
_CHUNK = 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The text's SimHash as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
            yield pd.Series(values.view(np.int64))

    return of(text)


def _bucket_masks(radius: int) -> list[int]:
    """Masks over the bit ranges of which two fingerprints within the radius share at least one choice."""
    parts = max(PARTS, radius + 2)
    edges = [round(64 * i / parts) for i in range(parts + 1)]
    ranges = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(ranges, parts - radius)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def compare_tiles(group: np.ndarray, bits: np.ndarray, radius: int) -> np.ndarray:
    """Per row the first row that it is linked to, directly or not, within its run of equal ``group``."""
    n = len(group)
    label = np.arange(n)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    last = np.repeat(np.r_[starts[1:], n], np.diff(np.r_[starts, n]))
    rows, step = np.arange(n), 1
    while len(rows := rows[rows + step < last[rows]]):
        near = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]) <= radius]
        if len(near):
            label = join_labels(label, near, near + step)
        step += 1
    return label


def links(prints: DataFrame, radius: int) -> DataFrame:
    """``(node, item)`` rows that connect all fingerprints within ``radius`` bits.

    ``prints`` has one row per distinct ``fp`` with the ``first`` document that has it.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.lit(m).alias("mask")) for i, m in enumerate(_bucket_masks(radius))])
    dealt = prints.withColumn("m", F.explode(tables)).select(
        F.xxhash64("m.t", F.col("fp").bitwiseAND(F.col("m.mask"))).alias("bucket"), "fp", "first"
    )
    crowds = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("fp"), F.col("parts"))
    band = F.floor(F.bit_count("fp") / (radius + 1))
    tiled = (
        dealt.join(crowds, "bucket")
        .withColumn("parts", F.ceil(F.col("n") / TILE))
        .withColumn("part", part)
        # rows of one band meet those of the next band in the slot that both are sent to
        .withColumn("slot", F.explode(F.array(band, band + 1)))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(
            F.xxhash64("bucket", "slot", F.least("part", "other"), F.greatest("part", "other")).alias("tile"), "fp", "first"
        )
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(rows: pd.DataFrame) -> pd.DataFrame:
            first = rows["first"].to_numpy()
            label = compare_tiles(rows["tile"].to_numpy(), rows["fp"].to_numpy().view(np.uint64), radius)
            joined = np.flatnonzero(label != np.arange(len(label)))
            return pd.DataFrame({"node": first[joined], "item": first[label[joined]]}).drop_duplicates()

        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            if not len(rows):
                continue
            open_tile = rows["tile"] == rows["tile"].iloc[-1]  # its other rows may come with the next batch
            rest = rows[open_tile]
            yield linked(rows[~open_tile])
        if rest is not None:
            yield linked(rest)

    found = (
        tiled.repartition("tile").sortWithinPartitions("tile").mapInPandas(compare, "node long, item long").distinct()
    )
    return found


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per document of ``docs(id, text)``: ``fingerprint`` in hex and ``component_id``, the
    smallest id of the documents it is linked to, itself included. ``keep`` names columns to carry along."""
    prints = docs.select(F.col(id_column).cast("long").alias("id"), fingerprints(F.col("text"), shingle).alias("fp"), *keep)
    prints = written(prints, "simhash")
    distinct = written(prints.where("id is not null").groupBy("fp").agg(F.min("id").alias("first")), "simhash-distinct")
    found = written(links(distinct, radius), "simhash-links")
    ends = found.unionByName(found.select(F.col("item").alias("node"), "item"))
    groups = components(ends).withColumnRenamed("node", "first")
    placed = distinct.join(groups, "first", "left").select("fp", F.coalesce("component", "first").alias("component_id"))
    return prints.join(placed, "fp", "left").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", *keep
    )
