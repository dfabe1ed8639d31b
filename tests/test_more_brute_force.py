"""More Spark jobs against plain-Python re-computations over the same small tables."""

import json
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from ticketlens.plans import accounts, approx, detection, recommending
from tests.rows import read_reply
from tests.test_brute_force import _calls, _parsed_reply, _succeeded


def _tickets(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "tickets.parquet"))


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_account_variants(spark, request, where):
    data_dir = request.getfixturevalue(where)
    t = _tickets(data_dir)

    def norm(name):
        folded = re.sub(r"\s+", " ", name.casefold()).strip()
        for suffix in (" inc.", " inc"):
            if folded.endswith(suffix):
                return folded[: -len(suffix)]
        return folded

    groups = defaultdict(lambda: [set(), 0])
    for account, n in t.groupby("account").size().items():
        key = norm(account)
        if key in ("", "unknown"):
            continue
        groups[key][0].add(account)
        groups[key][1] += n
    expected = {k: (sorted(v), n) for k, (v, n) in groups.items() if len(v) >= 2}
    got = {r.norm: (list(r.variants), r.tickets) for r in accounts.account_variants(spark, data_dir).collect()}
    assert got == expected and expected


def test_approximate_bounds(spark, sf_mid):
    overview = detection.window_overview(spark, sf_mid).collect()[0]
    estimate = approx.approx_window_overview(spark, sf_mid).collect()[0]
    assert estimate.tickets == overview.tickets
    assert abs(estimate.accounts_estimate - overview.accounts) <= 0.05 * overview.accounts
    window = detection.detection_window(spark, sf_mid).toPandas()
    for key, job in (("account", approx.approx_top_accounts), ("issue_type", approx.approx_top_issue_types)):
        shares = window[key].value_counts(normalize=True)
        got = {r[key]: r.share_estimate for r in job(spark, sf_mid).collect()}
        assert set(shares[shares >= 0.03].index) <= set(got)
        assert not set(shares[shares < 0.01].index) & set(got)
        assert all(abs(v - shares[k]) <= 0.005 for k, v in got.items())
    exact = {
        (r.pattern_type, r.account, r.group_key): r.unique_contacts
        for r in detection.all_time_patterns(spark, sf_mid).collect()
    }
    for r in approx.approx_unique_contacts(spark, sf_mid).collect():
        true = exact[(r.pattern_type, r.account, r.group_key)]
        assert abs(r.contacts_estimate - true) <= 0.05 * true and r.contacts_estimate <= r.ticket_count


def _typed_results(data_dir):
    """request_id -> (priority, type, estimate) for parsed or repaired requests."""
    calls = _calls(data_dir)
    out = {}
    for rid, group in calls.groupby("request_id"):
        row = _parsed_reply(group)
        if row is None:
            continue
        d = read_reply(row.reply_text)
        if d["converted"]:
            out[rid] = (d["priority"], d["recommendation_type"], d["estimate"], row.cache_key)
    return out


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_ranked_recommendations_and_impact(spark, request, where):
    data_dir = request.getfixturevalue(where)
    typed = _typed_results(data_dir)
    order = sorted(
        typed,
        key=lambda rid: ({"high": 0, "low": 2}.get(typed[rid][0], 1), -typed[rid][2], rid),
    )
    got = [(r.rank, r.request_id) for r in recommending.ranked_recommendations(spark, data_dir).collect()]
    assert sorted(got) == [(i + 1, rid) for i, rid in enumerate(order)]
    impact = recommending.total_impact(spark, data_dir).collect()[0]
    assert (impact.recommendations, impact.tickets_prevented) == (len(typed), sum(v[2] for v in typed.values()))


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_recommendation_report(spark, request, where):
    data_dir = request.getfixturevalue(where)
    cache = pd.read_parquet(os.path.join(data_dir, "recommendation_cache.parquet"))
    latest = cache.sort_values("run_seq").groupby("cache_key").tail(1)
    rows = []
    for r in latest.itertuples():
        d = read_reply(r.result_json)
        if d["parsed"] and d["converted"]:
            rows.append((r.cache_key, d["priority"], d["recommendation_type"], d["estimate"], list(r.ticket_numbers)))
    rows.sort(key=lambda x: ({"high": 0, "low": 2}.get(x[1], 1), -x[3], x[0]))
    labels = {"high": "*** HIGH ***", "medium": "  MEDIUM   ", "low": "   LOW    "}
    kinds = {"automation": "Automation", "training": "User Training", "process_change": "Process Change",
             "sales_opportunity": "Sales Opportunity"}
    expected = []
    for i, (key, priority, kind, estimate, numbers) in enumerate(rows, start=1):
        shown = ", ".join(numbers[:8]) + (" ..." if len(numbers) > 8 else "")
        expected.append((
            i, key,
            labels.get(priority, priority.upper() if priority is not None else None),
            kinds.get(kind, kind), shown, f"~{estimate} tickets/mo prevented",
        ))
    got = sorted(
        (r.rank, r.cache_key, r.priority_label, r.type_label, r.tickets, r.impact)
        for r in recommending.recommendation_report(spark, data_dir).collect()
    )
    assert got == expected


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_cache_lookup_truthiness(spark, request, where):
    data_dir = request.getfixturevalue(where)
    cache = pd.read_parquet(os.path.join(data_dir, "recommendation_cache.parquet"))
    latest = {r.cache_key: r.result_json for r in cache.sort_values("run_seq").groupby("cache_key").tail(1).itertuples()}

    def truthy(text):
        try:
            return bool(json.loads(text))
        except ValueError:
            return False

    for r in recommending.cache_lookup(spark, data_dir).collect():
        assert r.hit == (r.cache_key in latest and truthy(latest[r.cache_key]))
    forced = recommending.cache_lookup(spark, data_dir, force_refresh=True).collect()
    assert forced and not any(r.hit for r in forced)


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_run_summary(spark, request, where):
    data_dir = request.getfixturevalue(where)
    cache = pd.read_parquet(os.path.join(data_dir, "recommendation_cache.parquet"))
    latest = {r.cache_key: r.result_json for r in cache.sort_values("run_seq").groupby("cache_key").tail(1).itertuples()}
    lookup = recommending.cache_lookup(spark, data_dir).collect()
    ranked = detection.top_patterns(spark, data_dir).collect()
    calls = _calls(data_dir)
    fresh = {}
    for rid, group in calls.groupby("request_id"):
        row = _parsed_reply(group)
        if row is None:
            continue
        d = read_reply(row.reply_text)
        if not d["converted"]:
            continue
        key = (row.called_at, rid)
        if row.cache_key not in fresh or key > fresh[row.cache_key][0]:
            fresh[row.cache_key] = (key, d["estimate"])
    hits = [r for r in lookup if r.hit]
    misses = [r for r in lookup if not r.hit]
    fresh_misses = [r for r in misses if r.cache_key in fresh]
    impact = 0
    for r in hits:
        d = read_reply(latest[r.cache_key])
        if d["parsed"] and d["converted"]:
            impact += d["estimate"]
    impact += sum(fresh[r.cache_key][1] for r in fresh_misses)
    got = recommending.run_summary(spark, data_dir).collect()[0]
    assert (got.considered, got.below_threshold, got.hits, got.misses, got.fresh, got.failed, got.total_impact) == (
        len(ranked),
        sum(1 for r in ranked if r.ticket_count < 3),
        len(hits),
        len(misses),
        len(fresh_misses),
        len(misses) - len(fresh_misses),
        impact,
    )


def test_account_merged_patterns(spark, sf_mid):
    """Folding only merges spellings: a pattern's size is the sum over its spellings' members."""
    from ticketlens.operators import detect
    from ticketlens.plans.accounts import _normal_name

    window = detection.detection_window(spark, sf_mid).toPandas()
    folded = window.account.map(lambda a: a if _normal_name(a) in ("", "unknown") else _normal_name(a))
    window = window.assign(folded=folded)
    expected = {}
    for (acct, issue), group in window[window.issue_type != ""].groupby(["folded", "issue_type"]):
        if len(group) >= 2:
            expected[(acct, issue)] = (len(group), group.account.nunique())
    got = {
        (r.account, r.group_key): (r.ticket_count, r.variants)
        for r in accounts.account_merged_patterns(spark, sf_mid).collect()
        if r.pattern_type == detect.RECURRING
    }
    assert got == expected
    assert any(v > 1 for _, v in got.values())


def test_cached_recommendations_with_hits(spark, sf_mid, tmp_path):
    """A cache holding results for some current patterns: hits are typed from the cache."""
    import datetime as dt
    import shutil

    from ticketlens.operators.cache import DEFAULT_MODEL
    from ticketlens.sources.tables import RECOMMENDATION_CACHE

    data_dir = str(tmp_path)
    for name in ("tickets", "model_calls"):
        source = os.path.join(sf_mid, f"{name}.parquet")
        target = os.path.join(data_dir, f"{name}.parquet")
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, target)
    significant = {(r.pattern_type, r.account, r.group_key): r.rank for r in detection.significant_patterns(spark, data_dir).collect()}
    fps = {
        (r.pattern_type, r.account, r.group_key): r.fingerprint
        for r in recommending.pattern_fingerprint(spark, data_dir, model=DEFAULT_MODEL).collect()
        if (r.pattern_type, r.account, r.group_key) in significant
    }
    keys = sorted(fps, key=lambda k: significant[k])[:4]
    # made-up cached model results covering the typing rules
    results = [
        json.dumps({"priority": "high", "estimated_monthly_tickets_prevented": "6", "recommendation_type": "automation"}),
        json.dumps({"priority": None, "estimated_monthly_tickets_prevented": 3.7}),
        json.dumps({"estimated_monthly_tickets_prevented": "~6"}),
        json.dumps(["not", "an", "object"]),
    ]
    at = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    rows = [
        (fps[k], k[0], k[1], "x", [], text, DEFAULT_MODEL, at, i + 1) for i, (k, text) in enumerate(zip(keys, results))
    ]
    spark.createDataFrame(rows, RECOMMENDATION_CACHE).write.parquet(os.path.join(data_dir, "recommendation_cache.parquet"))
    got = {
        (r.pattern_type, r.account, r.group_key): (r.priority, r.recommendation_type, r.estimate, r.converted)
        for r in recommending.cached_recommendations(spark, data_dir).collect()
    }
    assert got == {
        keys[0]: ("high", "automation", 6, True),
        keys[1]: (None, "process_change", 3, True),
        keys[2]: ("medium", "process_change", None, False),
        keys[3]: (None, None, None, False),
    }
    summary = recommending.run_summary(spark, data_dir).collect()[0]
    assert summary.hits == 4 and summary.total_impact >= 9
