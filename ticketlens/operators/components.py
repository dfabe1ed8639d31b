"""Connected components of patterns that share member tickets.

Min-label propagation over the bipartite pattern-ticket graph: each round a
ticket takes the smallest label of its patterns (at most one per detector), then
each pattern takes the smallest label of its tickets and, by pointer jumping, the
label of that label, so a long chain of overlapping patterns settles in a
logarithmic number of rounds. Both steps are
``groupBy``/``min`` aggregates, so a pattern holding a third of all tickets
still combines map-side; no pairwise edges are ever emitted. Labels are
checkpointed each round to keep lineage short, and the loop stops when no
label changes (the driver only sees one count per round).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.session import checkpoint_root


def components(edges: DataFrame, node: str = "node", item: str = "item") -> DataFrame:
    """``(node, component)`` for every node of ``edges(node, item)``; the component
    id is the smallest node id connected to it through shared items."""
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.col(node).alias("node"), F.col(item).alias("item")).distinct().checkpoint()
    labels = links.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:  # labels only ever decrease
        item_label = links.join(labels, "node").groupBy("item").agg(F.min("label").alias("label"))
        proposed = links.join(item_label, "item").groupBy("node").agg(F.min("label").alias("proposed"))
        stepped = labels.join(proposed, "node", "left").select(
            "node", F.least("label", F.coalesce("proposed", "label")).alias("label"), F.col("label").alias("previous")
        )
        # pointer jumping: also take the label of one's label, which halves chains each round
        jumped = stepped.join(
            stepped.select(F.col("node").alias("label"), F.col("label").alias("_of_label")), "label", "left"
        )
        updated = jumped.select(
            "node", F.least("label", F.coalesce("_of_label", "label")).alias("label"), "previous"
        ).checkpoint()
        changed = updated.where(F.col("label") != F.col("previous")).limit(1).count()
        labels = updated.select("node", "label")
        if not changed:
            return labels.withColumnRenamed("label", "component")


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the sets of ``a[i]`` and ``b[i]``; a set's label is its smallest row."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return label
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(label, label[label]):
            label = label[label]
