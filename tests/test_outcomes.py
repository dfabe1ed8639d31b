"""Store refreshes, noise effects, keywords, pattern lives, payoff and cache use."""

import datetime as dt
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.rows import assert_same, read_reply, spark_rows
from ticketlens.operators.running import before_moments
from ticketlens.plans import detection, importing, outcomes, outcomes_sql

CASES = [
    (importing.refresh_store, outcomes_sql.REFRESH_STORE_SQL),
    (importing.noise_exclusion_effect, outcomes_sql.NOISE_EXCLUSION_EFFECT_SQL),
    (detection.pattern_keywords, outcomes_sql.PATTERN_KEYWORDS_SQL),
    (outcomes.pattern_lifecycle, outcomes_sql.PATTERN_LIFECYCLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_matches_expected_sql(spark, request, where, job, sql):
    data_dir = request.getfixturevalue(where)
    assert_same(job(spark, data_dir), sql, data_dir)


def rows_of(data_dir, table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    found = con.execute(f"SELECT DISTINCT * FROM read_parquet('{data_dir}/{table}.parquet')")
    names = [c[0] for c in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


def usable(text):
    return bool(text) and not text.lstrip().startswith("```") and read_reply(text)["truthy"]


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("since", [None, dt.date(2026, 1, 1)])
def test_cache_hit_rate_by_model(spark, request, where, since):
    data_dir = request.getfixturevalue(where)
    entries = defaultdict(list)
    for e in rows_of(data_dir, "recommendation_cache"):
        entries[e["cache_key"]].append(e)
    considered, ages = defaultdict(int), defaultdict(list)
    for p in rows_of(data_dir, "run_patterns"):
        if p["rank"] > 20 or p["ticket_count"] < 3 or (since and (p["window_start"] is None or p["window_start"] < since)):
            continue
        considered[p["model"]] += 1
        earlier = [e for e in entries[p["cache_key"]] if e["created_at"] < p["ran_at"]]
        last = max(earlier, key=lambda e: e["run_seq"], default=None)
        if last and not p["force_refresh"] and usable(last["result_json"]):
            ages[p["model"]].append((p["ran_at"] - last["created_at"]).days)
    got = {tuple(r) for r in outcomes.cache_hit_rate_by_model(spark, data_dir, since).collect()}
    assert got == {
        (m, n, len(ages[m]), n - len(ages[m]), len(ages[m]) / n, max(ages[m], default=None)) for m, n in considered.items()
    }


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_recommendation_payoff(spark, request, where):
    data_dir = request.getfixturevalue(where)
    current, created = {}, defaultdict(list)
    for e in sorted(rows_of(data_dir, "recommendation_cache"), key=lambda e: e["run_seq"]):
        current[e["cache_key"]] = e
    for t in rows_of(data_dir, "tickets"):
        if t["created"] is not None:
            created[t["account"]].append((t["issue_type"], t["created"].replace(tzinfo=dt.timezone.utc)))
    month, expected = dt.timedelta(days=30), set()
    for e in current.values():
        reply, at = read_reply(e["result_json"]), e["created_at"]
        if not (usable(e["result_json"]) and reply["converted"]) or at + month > dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc):
            continue
        times = [c for issue, c in created[e["account"]] if e["issue_type"] in ("", "(multiple)", issue)]
        before, after = sum(at - month <= c < at for c in times), sum(at <= c < at + month for c in times)
        expected.add((e["cache_key"], reply["estimate"], before, after, before - after, before - after >= reply["estimate"]))
    got = outcomes.recommendation_payoff(spark, data_dir)
    assert {tuple(r) for r in got.select("cache_key", "estimate", "before", "after", "prevented", "promise_kept").collect()} == expected
    assert expected


def test_events_at_the_moment_itself_do_not_count(spark):
    at = lambda day, hour=0: dt.datetime(2026, 3, day, hour)
    events = spark.createDataFrame([("a", at(1), 1), ("a", at(2), 2), ("a", at(2, 5), 4), (None, at(1), 8)], "k string, at timestamp_ntz, n long")
    moments = [("a", at(1), 0), ("a", at(2), 1), ("a", at(2, 5), 2), ("a", at(2, 6), 3), ("a", at(9), 4), ("b", at(9), 5), (None, at(9), 6)]
    asked = spark.createDataFrame(moments, "k string, at timestamp_ntz, i int")
    summed = {r.i: r.n for r in before_moments(events, asked, ["k"], "at", "n").collect()}
    assert summed == {0: None, 1: 1, 2: 3, 3: 7, 4: 7, 5: None, 6: 8}


def test_refreshing_again_changes_nothing(spark, sf_mid, tmp_path, monkeypatch):
    first = importing.refresh_store(spark, sf_mid)
    assert {r.change for r in first.select("change").distinct().collect()} == {"new", "updated", "unchanged"}
    stored = spark.read.parquet(first.inputFiles()[0].rpartition("/")[0]).drop("change")
    read = importing.read_table
    monkeypatch.setattr(importing, "read_table", lambda s, d, name: stored if name == "tickets" else read(s, d, name))
    again = importing.refresh_store(spark, sf_mid)
    assert again.where(F.col("change") != "unchanged").count() == 0
    assert spark_rows(again.drop("change")) == spark_rows(first.drop("change"))
