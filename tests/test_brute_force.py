"""Spark jobs against plain-Python re-computations over the same small tables."""

import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.rows import read_reply
from ticketlens.operators.window import Window
from ticketlens.plans import accounts, evidence, recommending


def _succeeded(calls):
    return calls[(calls.status_code >= 200) & (calls.status_code <= 299)]


def _calls(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "model_calls.parquet")).drop_duplicates("call_id")


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_request_outcomes(spark, request, where):
    data_dir = request.getfixturevalue(where)
    calls = _calls(data_dir)
    expected = {}
    for rid, group in calls.groupby("request_id"):
        first = group[~group.is_repair].sort_values("attempt")
        last = first.iloc[-1].status_code if len(first) else None
        good = _succeeded(first)
        if good.empty:
            outcome = "call_failed"
        else:
            d = read_reply(good.sort_values("attempt").iloc[-1].reply_text)
            if d["parsed"]:
                outcome = "parsed" if d["converted"] else "bad_estimate"
            else:
                rep = _succeeded(group[group.is_repair])
                outcome = "unparseable"
                if not rep.empty:
                    r = read_reply(rep.sort_values("attempt").iloc[-1].reply_text)
                    if r["parsed"]:
                        outcome = "repaired" if r["converted"] else "bad_estimate"
        expected[rid] = (len(first), None if pd.isna(last) else int(last), outcome)
    got = {
        r.request_id: (r.attempts, r.last_status, r.outcome)
        for r in recommending.model_call_outcomes(spark, data_dir).collect()
    }
    assert got == expected


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_decode_replies(spark, request, where):
    data_dir = request.getfixturevalue(where)
    calls = _calls(data_dir)
    ok = calls[(calls.status_code >= 200) & (calls.status_code <= 299) & calls.reply_text.notna()]
    expected = {}
    for row in ok.itertuples():
        d = read_reply(row.reply_text)
        expected[row.call_id] = (d["parsed"], d.get("priority"), d.get("estimate"), bool(d["parsed"] and d["converted"]))
    got = {
        r.call_id: (r.parsed, r.priority, r.estimate, r.converted)
        for r in recommending.decode_replies(spark, data_dir).collect()
    }
    assert got == expected


def _python_sample(members, k):
    ordered = sorted(
        members,
        key=lambda m: (-len(m["description"]), m["created"] is None, m["created"] or 0, m["ticket_number"]),
    )
    seen, firsts, rest = set(), [], []
    for m in ordered:
        (rest if m["sub_issue_type"] in seen else firsts).append(m)
        seen.add(m["sub_issue_type"])
    return [m["ticket_number"] for m in (firsts + rest)[:k]]


def test_representative_sample_all_time(spark, sf_mid):
    """Over all of history, where clusters exceed the sample size."""
    from ticketlens.operators import detect
    from ticketlens.plans.detection import tickets

    t = tickets(spark, sf_mid)
    patterns = detect.detect_patterns(t)
    measured = t.withColumn("description_length", F.length("description"))
    members = detect.pattern_members(measured, patterns, columns=("created", "sub_issue_type", "description", "description_length"))
    groups = defaultdict(list)
    for r in members.collect():
        groups[(r.pattern_type, r.account, r.group_key)].append(r.asDict())
    from ticketlens.operators import evidence as ev

    got = defaultdict(list)
    for r in ev.representative_sample(members, 15).collect():
        got[(r.pattern_type, r.account, r.group_key)].append((r.pick, r.ticket_number))
    assert any(len(v) > 15 for v in groups.values())
    for key, rows in groups.items():
        assert [t for _, t in sorted(got[key])] == _python_sample(rows, 15)


def test_overlap_groups(spark, sf_mid):
    from ticketlens.operators import detect
    from ticketlens.plans.detection import window_tickets

    w = window_tickets(spark, sf_mid, Window())
    members = detect.pattern_members(w, detect.detect_patterns(w), columns=()).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ticket = defaultdict(list)
    for m in members:
        pid = "|".join([m.pattern_type, m.account, m.group_key])
        find(pid)
        by_ticket[m.ticket_number].append(pid)
    for pids in by_ticket.values():
        for other in pids[1:]:
            a, b = find(pids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(set)
    for pid in parent:
        comps[find(pid)].add(pid)
    expected = {pid: min(c) for c in comps.values() for pid in c}
    got = {
        "|".join([r.pattern_type, r.account, r.group_key]): r.group_id
        for r in accounts.overlapping_pattern_groups(spark, sf_mid).collect()
    }
    assert got == expected


def test_rerun_reuses_cache(spark, sf_mid, tmp_path):
    """A second run over an unchanged store answers every pattern from the cache."""
    import json

    from ticketlens.plans.detection import tickets

    def model(system, prompt, temperature, max_tokens):
        # made-up reply standing in for a hosted model
        return json.dumps({"priority": "low", "estimated_monthly_tickets_prevented": 2})

    def no_wait(_):
        return None

    results = recommending.ResultCache(spark, str(tmp_path / "cache"))
    store = tickets(spark, sf_mid)
    first = recommending.recommend(spark, store, results, model, str(tmp_path / "run1"), sleep=no_wait).collect()
    second = recommending.recommend(spark, store, results, model, str(tmp_path / "run2"), sleep=no_wait).collect()
    assert first and all(r.source == "model" for r in first)
    assert len(second) == len(first) and all(r.source == "cache" for r in second)
    assert not (tmp_path / "run2" / "calls").exists()


def _parsed_reply(group):
    """The reply that parsed for one request (first pass, else repair), or None."""
    first = _succeeded(group[~group.is_repair])
    if first.empty:
        return None
    row = first.sort_values("attempt").iloc[-1]
    if read_reply(row.reply_text)["parsed"]:
        return row
    repair = _succeeded(group[group.is_repair])
    if repair.empty:
        return None
    row = repair.sort_values("attempt").iloc[-1]
    return row if read_reply(row.reply_text)["parsed"] else None


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_cache_upsert(spark, request, where):
    data_dir = request.getfixturevalue(where)
    calls = _calls(data_dir)
    fresh = {}
    for rid, group in calls.groupby("request_id"):
        row = _parsed_reply(group)
        if row is None:
            continue
        key = (row.called_at, rid)
        current = fresh.get(row.cache_key)
        if current is None or key > current[0]:
            fresh[row.cache_key] = (key, row.model, row.called_at, read_reply(row.reply_text)["priority"])
    cache = pd.read_parquet(os.path.join(data_dir, "recommendation_cache.parquet"))
    latest = cache.sort_values("run_seq").groupby("cache_key").tail(1)
    expected = {}
    for row in latest.itertuples():
        d = read_reply(row.result_json)
        expected[row.cache_key] = ("cached", row.model, row.created_at, d["priority"] if d["parsed"] else None)
    for key, (_, model, at, priority) in fresh.items():
        expected[key] = ("fresh", model, at, priority)
    got = {
        r.cache_key: (r.source, r.model, pd.Timestamp(r.written_at).tz_localize("UTC"), r.priority)
        for r in recommending.cache_upsert(spark, data_dir).collect()
    }
    assert got == {k: (s, m, pd.Timestamp(a).tz_convert("UTC"), p) for k, (s, m, a, p) in expected.items()}


def _window_members(spark, data_dir):
    from ticketlens.operators import detect
    from ticketlens.plans.detection import window_tickets

    w = window_tickets(spark, data_dir, Window())
    patterns = detect.detect_patterns(w)
    info = {(r.pattern_type, r.account, r.group_key): (r.issue_type, r.ticket_count) for r in patterns.collect()}
    members = defaultdict(list)
    for r in detect.pattern_members(w, patterns, columns=()).collect():
        members[(r.pattern_type, r.account, r.group_key)].append(r.ticket_number)
    return info, members


def _sha(ptype, account, issue, numbers, model):
    import hashlib

    text = "|".join([ptype, account, issue, ",".join(sorted(numbers)), model])
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_streamed_fingerprints_match(spark, sf_mid):
    from ticketlens.operators import detect
    from ticketlens.operators.fingerprint import fingerprints
    from ticketlens.plans.detection import tickets

    t = tickets(spark, sf_mid)
    patterns = detect.detect_patterns(t)
    members = detect.pattern_members(t, patterns, columns=())
    streamed = {
        (r.pattern_type, r.account, r.group_key, r.model): r.fingerprint
        for r in fingerprints(patterns, members, ["m1", "m2"]).collect()
    }
    lists = defaultdict(list)
    for r in members.collect():
        lists[(r.pattern_type, r.account, r.group_key)].append(r.ticket_number)
    issue = {(r.pattern_type, r.account, r.group_key): r.issue_type for r in patterns.collect()}
    expected = {
        (*key, m): _sha(key[0], key[1], issue[key], numbers, m) for key, numbers in lists.items() for m in ("m1", "m2")
    }
    assert streamed == expected


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_stale_and_drift(spark, request, where):
    data_dir = request.getfixturevalue(where)
    info, members = _window_members(spark, data_dir)
    cache = pd.read_parquet(os.path.join(data_dir, "recommendation_cache.parquet"))
    latest = cache.sort_values("run_seq").groupby("cache_key").tail(1)
    models = set(latest.model)
    live = {
        _sha(k[0], k[1], info[k][0], numbers, m) + "|" + m for k, numbers in members.items() for m in models
    }
    expected_stale = {r.cache_key for r in latest.itertuples() if r.cache_key + "|" + r.model not in live}
    got_stale = {r.cache_key for r in recommending.stale_cache_entries(spark, data_dir).collect()}
    assert got_stale == expected_stale

    model = "assist-large-2025-11"
    scoped = latest[latest.model == model]
    keys = set(scoped.cache_key)
    expected_drift = {}
    for k, numbers in members.items():
        issue = info[k][0]
        entries = scoped[(scoped.pattern_type == k[0]) & (scoped.account == k[1]) & (scoped.issue_type == issue)]
        if entries.empty or _sha(k[0], k[1], issue, numbers, model) in keys:
            continue
        newest = entries.sort_values("run_seq").iloc[-1]
        old, now = set(newest.ticket_numbers), set(numbers)
        expected_drift[k] = (newest.cache_key, len(now - old), len(old - now), len(now & old))
    got_drift = {
        (r.pattern_type, r.account, r.group_key): (r.cache_key, r.added, r.removed, r.kept)
        for r in recommending.cache_drift(spark, data_dir).collect()
    }
    assert got_drift == expected_drift
