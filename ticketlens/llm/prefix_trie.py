"""The trie of conversation openings: which conversations start alike, and what a shared prefix cache saves.

A node stands for a sequence of first turns that at least one conversation has; its members are
all conversations that start so. A cache that keeps a node's last text computes it once instead
of once a member.

Equal conversations are counted first, so a turn sequence is handled once however often it
occurs. The sequences are sorted across the cluster and processed in blocks of one Arrow batch.
Inside a block, neighbours have common prefix lengths with a sparse table of range minima over
them, and the first and last member of every prefix are found by binary searches in it, each on
its own. Nodes inside a block are final. Those that reach a block's first or last sequence may
go on in the next block: what both counted is taken off at the seam, and their parts are added.

Turns are compared by 128 bits of hash over role and text. They are ordered by turn number,
missing ones first; equal numbers are ordered by role, then by hash. Missing roles and texts
count as empty. Repeated rows are turns of their own. Rows without conversation id are left out,
as nothing tells whose turns they are. An empty table has no nodes. Other columns are not read.

One conversation's hashes must fit into a task (24 bytes a turn), and the ids of conversations
that are equal pass through one hasher, a batch at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.common import written

NO_ENDS = hashlib.sha256(b"").hexdigest()
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PIECES = pa.schema(
    [(c, pa.int64()) for c in ("a", "b", "parent_a", "parent_b", "depth", "conv_id", "parent_conv_id", *_COUNTS)]
    + [("ends_sha256", pa.string()), ("open", pa.bool_()), ("parent_open", pa.bool_())]
    + [("task", pa.int64()), *((c, pa.list_(pa.int64())) for c in ("first_path", "last_path", "chars"))]
)
_PIECES_SQL = (
    ", ".join(f"{c} bigint" for c in _PIECES.names[:11])
    + ", ends_sha256 string, open boolean, parent_open boolean, task bigint, first_path array<bigint>, last_path array<bigint>, chars array<bigint>"
)


class Minima:
    """Range minima of an array by a sparse table: level k holds the minimum of 2**k values from each place on."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (1 << len(self.levels)) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Minima of ``values[left : right + 1]``."""
        level = np.frexp((right - left + 1).astype(np.float64))[1] - 1
        out = np.empty(len(left), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][left[at]], self.levels[k][right[at] + 1 - (1 << int(k))])
        return out

    def last_at_least(self, rows: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The last row that no value below ``floor`` parts from ``rows``; value i lies between rows i - 1 and i."""
        rows = rows.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            inside = rows + 1 < len(level)
            step = inside & (level[np.where(inside, rows + 1, 0)] >= floor)
            rows += step.astype(np.int64) << k
        return rows

    def first_at_least(self, rows: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The first row that no value below ``floor`` parts from ``rows``."""
        rows = rows.copy()
        for k in reversed(range(len(self.levels))):
            start = rows + 1 - (1 << k)
            step = (start > 0) & (self.levels[k][np.maximum(start, 0)] >= floor)
            rows -= step.astype(np.int64) << k
        return rows


class Block:
    """Sorted distinct turn sequences, each with an empty root turn in front."""

    def __init__(self, batch: pa.RecordBatch):
        turns = batch.column("turns")
        self.sizes = np.diff(turns.offsets.to_numpy()).astype(np.int64)
        flat = turns.flatten()
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.depth = np.arange(len(flat)) - np.repeat(self.starts, self.sizes)
        self.chars = flat.field("chars").to_numpy()
        self.tail = self._running(self.chars)
        keys = np.stack([flat.field("a").to_numpy(), flat.field("b").to_numpy()], 1).view(np.uint64)
        powers = np.ones((self.sizes.max(), 2), np.uint64)
        np.multiply.accumulate(np.broadcast_to(_FACTORS, powers[1:].shape), out=powers[1:])
        self.path = self._running(keys * powers[self.depth]).view(np.int64)
        self.n, self.conv = batch.column("n").to_numpy(), batch.column("conv_id").to_numpy()
        self.ends = np.array(batch.column("ends_sha256").to_pylist(), object)

    def _running(self, values: np.ndarray) -> np.ndarray:
        """Sums from the start of each sequence; they wrap around."""
        sums = np.cumsum(values, axis=0, dtype=values.dtype)
        return sums - np.repeat((sums - values)[self.starts], self.sizes, axis=0)

    def sequence(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.starts[row], self.starts[row] + self.sizes[row])
        return self.path[at], self.chars[at]

    def shared(self) -> np.ndarray:
        """Turns that each sequence has in common with the one before, the root included."""
        row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        before = np.maximum(row - 1, 0)
        inside = (row > 0) & (self.depth < self.sizes[before])
        other = np.where(inside, self.starts[before] + self.depth, 0)
        equal = inside & (self.path == self.path[other]).all(1)
        return np.bincount(row[equal], minlength=len(self.sizes))

    def nodes(self) -> dict[str, np.ndarray]:
        """All prefixes of the block, each once, counted over the block's sequences."""
        rows, lcp = len(self.sizes), self.shared()
        minima = Minima(lcp)
        at = np.flatnonzero(self.depth >= np.repeat(lcp, self.sizes))  # prefixes that the sequence before lacks
        row, depth = np.repeat(np.arange(rows), self.sizes)[at], self.depth[at]
        left, right = minima.first_at_least(row, depth + 1), minima.last_at_least(row, depth + 1)
        number = np.cumsum(self.sizes - lcp) - (self.sizes - lcp)  # of each sequence's first own prefix
        of = lambda r, d: number[r] + d - lcp[r]
        top = np.flatnonzero(lcp > 0)  # the first own prefix of these hangs below one of an earlier sequence
        parent = np.arange(len(at)) - 1
        parent[number[top]] = of(minima.first_at_least(top, lcp[top]), lcp[top] - 1)
        child = depth > 0

        def over(values: np.ndarray) -> np.ndarray:
            sums = np.r_[0, np.cumsum(values)]
            return sums[right + 1] - sums[left]

        last = self.starts + self.sizes - 1
        total, before = self.tail[last], self.tail[at] - self.chars[at]
        own = total - np.where(lcp > 0, self.tail[self.starts + np.maximum(lcp, 1) - 1], 0)
        n, members = over(self.n), over(self.n * total)
        # characters below the prefix, counted for every member, less those of every node once
        once = over(own) - own[left] + total[left] - before
        conv = Minima(self.conv).between(left, right)
        reaches = (left == 0) | (right == rows - 1)
        ends = np.full(len(at), None, object)
        ends[of(np.arange(rows), self.sizes - 1)] = self.ends
        parents = np.where(child, parent, 0)
        return {
            "a": self.path[at, 0],
            "b": self.path[at, 1],
            "parent_a": np.where(child, self.path[at[parents], 0], 0),
            "parent_b": np.where(child, self.path[at[parents], 1], 0),
            "depth": depth,
            "conv_id": conv,
            "parent_conv_id": conv[parents],
            "n_convs": n,
            "n_children": np.bincount(parent[child], minlength=len(at)),
            "n_leaves": over(np.r_[lcp[1:] < self.sizes[:-1], True]),
            "saved_tokens": members - n * before - once,
            "ends_sha256": ends,
            "open": reaches,
            "parent_open": reaches[parents],
        }


def seam(before: tuple[np.ndarray, np.ndarray], after: tuple[np.ndarray, np.ndarray]) -> dict[str, np.ndarray]:
    """Corrections for the prefixes that the last sequence of one block shares with the first of the next."""
    (path, chars), (other, _) = before, after
    size = min(len(path), len(other))
    shared = int((path[:size] == other[:size]).all(1).sum())
    path, depth = path[:shared], np.arange(shared)
    up = np.maximum(depth - 1, 0)
    return {
        "a": path[:, 0],
        "b": path[:, 1],
        "parent_a": np.where(depth > 0, path[up, 0], 0),
        "parent_b": np.where(depth > 0, path[up, 1], 0),
        "depth": depth,
        "n_convs": np.zeros(shared, np.int64),
        "n_children": -(depth < shared - 1).astype(np.int64),
        "n_leaves": np.full(shared, -int(shared == len(chars))),
        "saved_tokens": np.cumsum(chars[:shared][::-1])[::-1],
        "open": np.ones(shared, bool),
        "parent_open": np.ones(shared, bool),
    }


def _rows(columns: dict[str, object]) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type, from_pandas=True) if f.name in columns else pa.nulls(n, f.type) for f in _PIECES], schema=_PIECES
    )


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        block = Block(batch)
        yield _rows(block.nodes())
        if last is None:
            first = block.sequence(0)
        else:
            yield _rows(seam(last, block.sequence(0)))
        last = tuple(part.copy() for part in block.sequence(-1))
    if last is not None:
        yield _rows({"task": [TaskContext.get().partitionId()], "first_path": [first[0].ravel()], "last_path": [last[0].ravel()], "chars": [last[1]]})


def _close_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        for edge in batch.to_pylist():
            first = np.array(edge["first_path"]).reshape(-1, 2)
            if last is not None:
                yield _rows(seam(last, (first, None)))
            last = np.array(edge["last_path"]).reshape(-1, 2), np.array(edge["chars"])


def _hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the comma-joined ids of each run of equal ``key``."""
    current, hasher = None, None
    for batch in batches:
        done = []
        for key, rows in batch.groupby(["key_a", "key_b"], sort=False):
            ids = ",".join(rows["id"]).encode()
            if key == current:
                hasher.update(b"," + ids)
                continue
            if current is not None:
                done.append((*current, hasher.hexdigest()))
            current, hasher = key, hashlib.sha256(ids)
        if done:
            yield pd.DataFrame(done, columns=["key_a", "key_b", "ends_sha256"])
    if current is not None:
        yield pd.DataFrame([(*current, hasher.hexdigest())], columns=["key_a", "key_b", "ends_sha256"])


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(turns, n, conv_id, ends_sha256)`` per distinct sequence: how many conversations have it, the smallest
    of their ids and the digest of all. ``conversations(conv_id)`` adds those without any turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.length(text).cast("long").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    root = F.array(F.struct(*[F.lit(0).cast("long").alias(c) for c in ("a", "b", "chars")]))
    whole = F.concat(root, F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["chars"].alias("chars"))))
    keys = (F.xxhash64("turns").alias("key_a"), F.xxhash64(F.lit(1), "turns").alias("key_b"))
    sequences = written(listed.select("conv_id", whole.alias("turns")).select("conv_id", "turns", *keys), "conversations")
    distinct = sequences.groupBy("key_a", "key_b").agg(F.first("turns").alias("turns"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    in_order = sequences.select("key_a", "key_b", "conv_id").repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "conv_id")
    ids = in_order.select("key_a", "key_b", F.col("conv_id").cast("string").alias("id"))
    return distinct.join(ids.mapInPandas(_hash_ids, "key_a long, key_b long, ends_sha256 string"), ["key_a", "key_b"]).select("turns", "n", "conv_id", "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over ``turns(conv_id, turn, role, text)``.

    A node is named by its ``depth`` and ``conv_id``, the smallest member. ``parent_conv_id`` is its parent's,
    ``n_convs`` counts its members, ``n_children`` the nodes one turn deeper, ``n_leaves`` the childless nodes
    of its subtree, ``saved_tokens`` the characters that caching the subtree saves, and ``ends_sha256`` is the
    digest of the comma-joined ids of members that end here.
    """
    in_order = turn_sequences(turns, conversations).repartitionByRange("turns").sortWithinPartitions("turns")
    pieces = written(in_order.mapInArrow(_count_blocks, _PIECES_SQL), "trie")
    edges = pieces.where("task is not null").coalesce(1).sortWithinPartitions("task")  # one row a task
    parts = pieces.where("open").unionByName(edges.mapInArrow(_close_seams, _PIECES_SQL))
    merged = written(
        parts.groupBy("a", "b", "depth", "parent_a", "parent_b").agg(
            F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _COUNTS], F.max("ends_sha256").alias("ends_sha256")
        ),
        "trie-seams",
    )
    parents = merged.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", *_COUNTS, "ends_sha256"]
    hanging = pieces.where("not open and parent_open").select("parent_a", "parent_b", *columns).unionByName(merged.select("parent_a", "parent_b", *columns))
    placed = hanging.join(parents, ["parent_a", "parent_b", "depth"], "left").select("parent_conv_id", *columns)
    nodes = pieces.where("not open and not parent_open").select("parent_conv_id", *columns).unionByName(placed)
    return nodes.select("conv_id", "depth", "parent_conv_id", *_COUNTS, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
