"""The conversation trie against one built turn by turn in a dict. The chat turns are made up for the tests."""

import hashlib
import random

import pytest

from ticketlens.llm import prefix_trie


def plain_trie(conversations):
    """Rows of all nodes of ``{id: [(role, text), ...]}``."""
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        leaves, saved = 0 if node in children else 1, (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for child in children.get(node, []):
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children.get(node, [])), *below(node), digest(ends.get(node, [])))
        for node, m in members.items()
    )


def rows_of(conversations):
    return [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def found(df):
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


SCHEMA = "conv_id long, turn long, role string, text string, depth string"


@pytest.mark.parametrize("batch,partitions", [(10000, 1), (1, 4), (3, 3), (7, 8)])
def test_equals_plain_trie(spark, batch, partitions):
    rng = random.Random(batch)
    texts = [("user", "hi"), ("assistant", "hi"), ("user", "ünd so"), ("", "")]
    conversations = {i: rng.choices(texts[: rng.choice([1, 2, 4])], k=rng.choice([0, 1, 2, 3, 3, 5])) for i in range(-20, 130)}
    conversations |= {i: [texts[0]] * 40 for i in range(200, 205)}
    before = {k: spark.conf.get(k) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    for key, value in zip(before, (batch, partitions, "false")):
        spark.conf.set(key, value)
    try:
        turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(3)
        ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
        assert found(prefix_trie.prefix_trie(turns, ids)) == plain_trie(conversations)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_odd_rows(spark):
    rows = [(1, None, "user", None, "x"), (1, 0, None, "b", "x"), (1, 0, None, "b", "x"), (2, 5, "user", "", "x"), (None, 0, "user", "b", "x"), (3, 1, "user", "long " * 100000, "x")]
    want = {1: [("user", ""), ("", "b"), ("", "b")], 2: [("user", "")], 3: [("user", "long " * 100000)]}
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found(prefix_trie.prefix_trie(turns)) == plain_trie(want)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
