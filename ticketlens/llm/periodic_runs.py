"""Periodic runs: stretches of a text whose words repeat with a fixed period.

A run has a smallest period q (words q apart are equal), at least ``min_length`` words and
``min_repeats`` times its period, and cannot grow by a neighbouring word. Generated text that
is stuck in a loop, tables of equal rows and repeated boilerplate all show as runs.

The suffixes of a text's word sequence are sorted, neighbours are joined in order of
decreasing common prefix (Kruskal's order) with union-find, and every joined class keeps its
positions in order. Two positions that become neighbours at a distance no greater than their
common prefix start a repetition with that distance as its smallest period: a smaller one
would have put a position between them earlier. Each run is met once, at its first word.

Texts are handled in blocks of about ``BLOCK`` words, all in one array; words of different
texts never count as equal. A longer text is a block of its own and is never cut.

A null, empty or blank text has no words and no runs. Rows with equal or missing ids are
reported one by one. An empty table gives an empty result. Columns other than id and text
are not read, whatever their names.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 200_000


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Start positions in suffix order, and per k the class of every position by its next 2**k symbols.

    Only positions that still share a class are sorted again when the compared length doubles.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    places, suffixes, keys = np.arange(n), order.copy(), symbols[order]
    ranks, classes, step = np.full(n + 1, -1), [], 1
    while len(places):
        new = np.r_[True, keys[1:] != keys[:-1]]
        ranks[suffixes] = np.maximum.accumulate(np.where(new, places, 0))
        order[places] = suffixes
        classes.append(ranks.astype(np.int32))
        alone = new & np.r_[new[1:], True]
        places, suffixes = places[~alone], suffixes[~alone]
        keys = ranks[suffixes] * (n + 1) + ranks[np.minimum(suffixes + step, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        suffixes, keys, step = suffixes[by_key], keys[by_key], step * 2
    return order, classes


def common_prefixes(a: np.ndarray, b: np.ndarray, classes: list[np.ndarray]) -> np.ndarray:
    """Number of equal symbols from positions ``a`` and ``b`` on."""
    a, b, common = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for k in reversed(range(len(classes))):
        step = (classes[k][a] == classes[k][b]).astype(np.int64) << k
        a, b, common = a + step, b + step, common + step
    return common


def join_classes(positions: list[int], links: list[tuple[int, int]], reach: int) -> Iterator[tuple[int, int, int]]:
    """``(position, distance, common prefix)`` of positions that become neighbours when classes join.

    ``links`` holds (i, common prefix) for ``positions[i]`` and ``positions[i + 1]`` in suffix order,
    longest first. Pairs further apart than the common prefix over ``reach`` are left out.
    """
    parent, members = list(range(len(positions))), [[p] for p in positions]

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, common in links:
        small, large = find(i), find(i + 1)
        if len(members[small]) > len(members[large]):
            small, large = large, small
        few, many, far = members[small], members[large], common // reach
        for k, position in enumerate(few):
            at = bisect_left(many, position)
            if at and position - many[at - 1] <= far and (k == 0 or few[k - 1] < many[at - 1]):
                yield many[at - 1], position - many[at - 1], common
            if at < len(many) and many[at] - position <= far and (k + 1 == len(few) or few[k + 1] > many[at]):
                yield position, many[at] - position, common
        if 16 * len(few) < len(many):
            for position in few:
                insort(many, position)
        else:
            many += few
            many.sort()
        parent[small], members[small] = large, []


def find_runs(symbols: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
    """All runs of a symbol sequence as rows (start, length, period), by start, then period."""
    least = min(max(min_length - q, (min_repeats - 1) * q) for q in range(1, max(2, min_length)))
    order, classes = sort_suffixes(symbols)
    level = least.bit_length() - 1
    if len(classes) <= level:
        return np.empty((0, 3), np.int64)
    near = np.flatnonzero(classes[level][order[:-1]] == classes[level][order[1:]])
    common = common_prefixes(order[near], order[near + 1], classes)
    near, common = near[common >= least], common[common >= least]
    places = np.union1d(near, near + 1)
    longest_first = np.argsort(-common, kind="stable")
    links = zip(np.searchsorted(places, near[longest_first]).tolist(), common[longest_first].tolist())
    found = [
        (start, distance + shared, distance)
        for start, distance, shared in join_classes(order[places].tolist(), links, min_repeats - 1)
        if distance + shared >= min_length and (start == 0 or symbols[start - 1] != symbols[start - 1 + distance])
    ]
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words that no run repeats, joined by spaces."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words).decode("utf-8", "replace")


def _blocks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    block, size = [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()
        if block and size + len(words) > BLOCK:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    yield block


def _runs_of(texts: pd.Series, min_length: int, min_repeats: int) -> pd.DataFrame:
    rows = []
    for block in _blocks(texts):
        symbols, known = [], 0
        for words in block:
            numbers: dict[bytes, int] = {}
            symbols += [numbers.setdefault(word, known + len(numbers)) for word in words]
            known += len(numbers)
        runs = find_runs(np.array(symbols, np.int64), min_length, min_repeats)
        ends = np.cumsum([len(words) for words in block])
        for words, end, own in zip(block, ends, np.split(runs, np.searchsorted(runs[:, 0], ends[:-1]))):
            own = own - [end - len(words), 0, 0]
            rows.append((*own.T, _collapsed(words, own)))
    return pd.DataFrame(rows, columns=["start", "length", "period", "text"])


def periodic_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4, id_column: str = "doc_id") -> DataFrame:
    """Per row of ``docs(id, text)``: its ``runs`` (start, length and period in words, from word 0) by start,
    then period, and its ``text`` without the repetitions: of each run the first period stays."""
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, text string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _runs_of(texts, min_length, min_repeats)

    found = docs.select(F.col(id_column), of(F.col("text")).alias("found"))
    runs = F.arrays_zip(*[F.col(f"found.{c}").alias(c) for c in ("start", "length", "period")])
    return found.select(id_column, runs.alias("runs"), F.col("found.text").alias("text"))


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often, fractions included; the first of equals; null without runs."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def report_runs(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per row its number of runs, the strongest run, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    best = F.col("best")
    return periodic_runs(docs, id_column=id_column).withColumn("best", strongest(F.col("runs"))).select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        *[best[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * best["length"] / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
