"""Drops lines that other documents already hold, by sharded minimal perfect hashing.

A line's key is the line without outer white space and with A-Z lower-cased. Of a key
of ``min_chars`` code points or more that occurs in several documents, only the
document with the smallest id keeps its lines.

Keys travel as 128-bit hashes, never as text. Repeated keys are cut into shards, and
each shard gets a minimal perfect hash that numbers its keys, with three arrays in
that order: a fingerprint, the count of documents and the first document. Documents
send the hashes of their lines to the shards, where a lookup in the arrays decides; the
fingerprint tells a line that was never indexed from one that was. Shards that very
common lines make busy are served by several tasks, each with a copy of the arrays.

Null and empty texts are one empty line and stay as they are. Repeats within the
keeping document stay. Rows that share an id count as one document. Rows without an id
keep their lines and take none from others. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.common import let, written

#: Mean number of repeated keys in a shard, and of lines that one task looks up in it.
SHARD_KEYS = 1 << 16
SHARD_LINES = 1 << 21

_KEYS = "id long, line long, high long, low long, fresh int"
_ARRAYS = "shard long, levels array<binary>, fingerprints binary, counts binary, firsts binary"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit number over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))
    return (_mix(high + salt) ^ _mix(low ^ salt)) % np.uint64(size)


def build_levels(high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash over distinct 128-bit keys.

    Each level is a bit array about twice as long as the keys left; a key that is
    alone in its place sets the bit there, the others go on to the next level.
    """
    levels = []
    while len(high):
        size = 64 * (len(high) // 32 + 1)
        at = _places(high, low, len(levels), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        left = ~alone[at]
        high, low = high[left], low[left]
    return levels


def number_keys(levels: list[np.ndarray], high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Each key's number from 0; -1 for keys that reach no level. Foreign keys may get any number."""
    number, left, before = np.full(len(high), -1), np.arange(len(high)), 0
    for level, bits in enumerate(levels):
        at = _places(high[left], low[left], level, 64 * len(bits))
        word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        set_here = (bits[word] >> bit) & np.uint64(1) == 1
        ranks = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
        below = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        rank = before + np.r_[0, ranks][word] + below
        number[left[set_here]] = rank[set_here]
        left, before = left[~set_here], before + int(ranks[-1])
    return number


def _line_keys(min_chars: int):
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            ids, lines, hashes, fresh = [], [], [], []
            for doc, text, start in zip(docs["id"], docs["text"], docs["start"]):
                seen = set()
                for i, line in enumerate((text or "").encode("utf-8", "replace").lower().split(b"\n")):
                    line = line.strip()
                    if len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode()) < min_chars):
                        continue
                    key = xxhash.xxh3_128_digest(line)
                    ids.append(doc), lines.append(start + i), hashes.append(key), fresh.append(key not in seen)
                    seen.add(key)
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pd.DataFrame(
                {"id": ids, "line": lines, "high": halves[:, 0], "low": halves[:, 1], "fresh": np.array(fresh, np.int32)}
            )

    return keys


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    high, low = (rows[c].to_numpy().view(np.uint64) for c in ("high", "low"))
    levels = build_levels(high, low)
    order = np.argsort(number_keys(levels, high, low))
    return pd.DataFrame(
        {
            "shard": rows["shard"].iloc[:1],
            "levels": [[bits.tobytes() for bits in levels]],
            "fingerprints": [low[order].tobytes()],
            "counts": [rows["docs"].to_numpy(np.int64)[order].tobytes()],
            "firsts": [rows["first"].to_numpy(np.int64)[order].tobytes()],
        }
    )


def _look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines to drop. Rows come by cell, the shard's arrays before the lines."""
    cell = arrays = None
    for rows in batches:
        for key, group in rows.groupby("cell", sort=False):
            index = group[group["levels"].notna()]
            if len(index):
                cell, row = key, index.iloc[0]
                arrays = [np.frombuffer(bits, np.uint64) for bits in row["levels"]], *(
                    np.frombuffer(row[c], t) for c, t in (("fingerprints", np.uint64), ("counts", np.int64), ("firsts", np.int64))
                )
            lines = group[group["levels"].isna()]
            if key != cell or not len(lines):
                continue
            levels, prints, counts, firsts = arrays
            high, low = (lines[c].to_numpy(np.int64).view(np.uint64) for c in ("high", "low"))
            number = number_keys(levels, high, low)
            known = (number >= 0) & (prints[number] == low) & (counts[number] > 1)
            drop = known & (firsts[number] != lines["id"].to_numpy(np.int64))
            yield lines.loc[drop, ["id", "line"]]


def first_line(text: Column) -> Column:
    """The number of a text's first line, set apart by text so that rows of one id don't mix up their lines."""
    return F.shiftleft(F.crc32(F.coalesce(text, F.lit("")).cast("binary")), 31)


def repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``(id, line)`` of every line of ``docs(id, text)`` that an earlier document holds; lines count from ``first_line``."""
    known = docs.where("id is not null").select(F.col("id").cast("long"), "text", first_line(F.col("text")).alias("start"))
    keys = written(known.mapInPandas(_line_keys(min_chars), _KEYS), "line-keys")
    repeated = written(
        keys.groupBy("high", "low").agg(F.sum("fresh").alias("docs"), F.min("id").alias("first")).where("docs > 1"),
        "repeated-keys",
    )
    shards = repeated.count() // SHARD_KEYS + 1
    tasks = keys.count() // SHARD_LINES + 1  # lines spread evenly but for the repeated ones
    shard = F.pmod("high", F.lit(shards))
    index = written(repeated.withColumn("shard", shard).groupBy("shard").applyInPandas(_index_shard, _ARRAYS), "line-index")
    busy = written(
        repeated.groupBy(shard.alias("shard")).agg((F.ceil(F.sum("docs") / SHARD_LINES) + tasks // shards).alias("copies")),
        "line-shards",
    )
    cell = F.xxhash64("shard", "copy")
    arrays = (
        index.join(busy, "shard")
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
        .select(
            cell.alias("cell"), F.lit(0).cast("long").alias("id"), F.lit(-1).cast("long").alias("line"), F.lit(0).cast("long").alias("high"),
            F.lit(0).cast("long").alias("low"), "levels", "fingerprints", "counts", "firsts",
        )
    )
    lookups = (
        keys.withColumn("shard", shard)
        .join(busy, "shard")
        .withColumn("copy", F.pmod(F.xxhash64("id", "line"), "copies"))
        .select(cell.alias("cell"), "id", "line", "high", "low")
    )
    return (
        lookups.unionByName(arrays, allowMissingColumns=True)
        .repartition("cell")
        .sortWithinPartitions("cell", "line")
        .mapInPandas(_look_up, "id long, line long")
    )


def dedup_lines(docs: DataFrame, min_chars: int = 10, id_column: str = "doc_id") -> DataFrame:
    """``docs(id, text, ...)`` with repeated lines taken out of ``text``, plus ``n_lines`` before and ``n_dropped``."""
    found = repeated_lines(docs.select(F.col(id_column).alias("id"), "text"), min_chars)
    dropped = written(found.groupBy("id").agg(F.collect_list("line").alias("_dropped")), "dropped-lines")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    start = first_line(F.col("text"))
    kept = F.array_except(let(start, lambda s: F.sequence(s, s + F.size("_lines") - 1)), F.col("_dropped"))
    joined = (
        docs.join(dropped.withColumnRenamed("id", "_id").hint("merge"), F.col(id_column) == F.col("_id"), "left")
        .withColumn("_lines", lines)
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("_kept", F.when(F.col("_dropped").isNotNull(), kept))
        .withColumn("n_dropped", F.coalesce(F.col("n_lines") - F.size("_kept"), F.lit(0)).cast("long"))
    )
    rest = let(start, lambda s: F.array_join(F.transform("_kept", lambda i: F.get("_lines", (i - s).cast("int"))), "\n"))
    return joined.withColumn("text", F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(rest)).drop(
        "_id", "_dropped", "_lines", "_kept"
    )
