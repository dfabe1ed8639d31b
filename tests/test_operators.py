"""Direct tests of the distributed ranking and the connected-components operator."""

import random

from pyspark.sql import functions as F

from ticketlens.operators.components import components
from ticketlens.operators.ordering import rank_rows


def test_rank_rows_matches_a_sort(spark):
    random.seed(7)
    rows = [(i, random.randint(0, 20), random.choice(["a", "b", None])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, score int, tag string").repartition(7)
    order = [F.col("score").desc(), F.col("tag").asc_nulls_last(), F.col("id").asc()]
    got = sorted((r["rank"], r.id) for r in rank_rows(df, order).collect())
    expected = sorted(rows, key=lambda r: (-r[1], r[2] is None, r[2] or "", r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_components_on_a_chain_a_star_and_a_singleton(spark):
    # nodes share items along a 30-long chain, around a star, and one stands alone
    chain = [(f"c{i:02d}", f"x{i}") for i in range(30)] + [(f"c{i + 1:02d}", f"x{i}") for i in range(29)]
    star = [("s0", "hub"), ("s1", "hub"), ("s2", "hub"), ("s3", "y")]
    alone = [("z", "only")]
    edges = spark.createDataFrame(chain + star + alone, "node string, item string")
    got = {r.node: r.component for r in components(edges).collect()}
    assert all(got[f"c{i:02d}"] == "c00" for i in range(30))
    assert got["s0"] == got["s1"] == got["s2"] == "s0" and got["s3"] == "s3"
    assert got["z"] == "z"
