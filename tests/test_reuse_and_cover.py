"""Cache lookups by overlap and the order of patterns by what they add, against plain loops."""

import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.rows import duck_rows, read_reply
from tests.test_outcomes import rows_of
from ticketlens.operators import cover, similar
from ticketlens.plans import accounts, cache_reuse, detection, detection_sql

ORDER = {"recurring_issue": 0, "repeat_contact": 1, "same_day_burst": 2}


def plain_cover(members):
    """Patterns one by one, that with the most new tickets first."""
    left, taken, covered = {p: set(t) for p, t in members.items()}, [], 0
    while left:
        best = min(left, key=lambda p: (-len(left[p]), ORDER[p[0]], *p[1:]))
        new = left.pop(best)
        covered += len(new)
        taken.append((len(taken) + 1, *best, len(new), covered))
        left = {p: t - new for p, t in left.items() if t - new}
    return taken


def test_cover_equals_greedy_run(spark):
    rng = random.Random(2)
    members = defaultdict(set)
    for i in range(400):
        account = rng.choice("aaab")
        for kind in ORDER:
            if rng.random() < 0.8:
                members[kind, account, str(int(rng.paretovariate(0.7)) % 25)].add(f"T{i}")
    rows = [(*p, t) for p, tickets in members.items() for t in tickets]
    df = spark.createDataFrame(rows + rows[:50], "pattern_type string, account string, group_key string, ticket_number string")
    assert [tuple(r) for r in cover.greedy_cover(df).orderBy("pos").collect()] == plain_cover(members)
    assert cover.greedy_cover(df.limit(0)).count() == 0


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_pattern_cover(spark, request, where):
    data_dir = request.getfixturevalue(where)
    members = defaultdict(set)
    for kind, account, key, ticket, *_ in duck_rows(detection_sql.PATTERN_MEMBERS_SQL, data_dir):
        members[kind, account, key].add(ticket)
    total = len(detection.window_tickets(spark, data_dir).collect())
    got = [tuple(r) for r in detection.pattern_cover(spark, data_dir).orderBy("pos").collect()]
    want = [(pos, *p, len(members[tuple(p)]), new, covered, covered / total) for pos, *p, new, covered in plain_cover(members)]
    assert got == want and len(want) > 20


def test_similar_sets_equal_all_pairs(spark):
    rng = random.Random(6)
    base = [rng.sample(range(60), rng.randint(0, 30)) for _ in range(12)]

    def sets(n):
        out = []
        for i in range(n):
            items = set(rng.choice(base))
            for _ in range(rng.randint(0, 3)):
                items ^= {rng.randint(0, 59)}
            out.append((i, rng.choice("xy"), [str(v) for v in items]))
        return out

    left, right = sets(60), sets(70)
    for share in (Fraction(9, 10), Fraction(7, 10), Fraction(1)):
        schema = "id long, k string, items array<string>"
        got = similar.similar_sets(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["k"], share)
        want = {
            (i, j, len(set(a) & set(b)), len(a), len(b))
            for i, k, a in left for j, m, b in right
            if k == m and (a or b) and Fraction(len(set(a) & set(b)), len(set(a) | set(b))) >= share
        }
        rows = [tuple(r) for r in got.collect()]
        assert set(rows) == want and len(rows) == len(want) > 5


@pytest.mark.parametrize("tile", [8, 2048])
def test_linked_sets_connect_all_similar_sets_by_few_links(spark, monkeypatch, tile):
    monkeypatch.setattr(similar, "TILE", tile)
    rng, share = random.Random(5), Fraction(7, 10)
    base = [{str(v) for v in rng.sample(range(40), rng.randint(3, 20))} for _ in range(12)]
    sets = [(f"s{i}", rng.choice("xy"), sorted(rng.choice(base) ^ {str(rng.randint(0, 39))})) for i in range(150)]
    sets += [(f"c{i}", "z", ["a", "b", "c", "d", "e", "f", "g", "h", f"own{i}"]) for i in range(60)] + [("empty", "z", [])]
    links = similar.linked_sets(spark.createDataFrame(sets, "id string, k string, items array<string>"), ["k"], share).collect()

    def groups(pairs):
        label = {i: i for i, _, _ in sets}
        for a, b in pairs:
            old, new = label[a], label[b]
            label = {i: new if g == old else g for i, g in label.items()}
        found = defaultdict(set)
        for i, g in label.items():
            found[g].add(i)
        return {frozenset(g) for g in found.values()}

    alike = [
        (i, j) for i, k, a in sets for j, m, b in sets
        if i < j and k == m and a and b and Fraction(len(set(a) & set(b)), len(set(a) | set(b))) >= share
    ]
    assert groups(links) == groups(alike) and len(groups(alike)) > 5
    if tile > len(sets):
        assert len(links) < len(sets) < len(alike)


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_tolerant_cache_lookup(spark, request, where):
    data_dir = request.getfixturevalue(where)
    scope = lambda row: (row["pattern_type"], row["account"], row["issue_type"], row["model"])
    tickets = {c["cache_key"]: {t for t in c["ticket_numbers"] if t} for c in rows_of(data_dir, "run_clusters")}
    entries = defaultdict(list)
    for e in rows_of(data_dir, "recommendation_cache"):
        entries[e["cache_key"]].append(e)
    in_scope = defaultdict(set)
    for key, rows in entries.items():
        for e in rows:
            in_scope[scope(e)].add(key)
    want = set()
    for p in rows_of(data_dir, "run_patterns"):
        if p["rank"] > 20 or p["ticket_count"] < 3 or p["force_refresh"]:
            continue
        own, found = tickets.get(p["cache_key"], set()), []
        for key in in_scope[scope(p)]:
            e = max((e for e in entries[key] if e["created_at"] < p["ran_at"]), key=lambda e: e["run_seq"], default=None)
            if e is None or scope(e) != scope(p) or not read_reply(e["result_json"])["truthy"]:
                continue
            other = {t for t in e["ticket_numbers"] if t}
            if own | other and 10 * len(own & other) >= 9 * len(own | other):
                age = (p["ran_at"] - e["created_at"]).days
                found.append((Fraction(len(own & other), len(own | other)), e["run_seq"], len(own - other), len(other - own), age))
        share, seq, *rest = max(found, default=(None,) * 5)
        want.add((p["log_id"], seq, None if share is None else float(share), *rest))
    rows = [tuple(r) for r in cache_reuse.tolerant_cache_lookup(spark, data_dir).collect()]
    assert set(rows) == want and len(rows) == len(want)
    assert any(r[3] or r[4] for r in rows) and any(r[1] is None for r in rows)


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_untyped_recurring_issues(spark, request, where):
    data_dir = request.getfixturevalue(where)
    by_account = defaultdict(list)
    for t in rows_of(data_dir, "tickets"):
        words = {w for c in ("title", "description") for w in re.findall(r"[^\W\d_]{3,}", t[c].lower())}
        if t["issue_type"] == "" and words:
            by_account[t["account"]].append((t["ticket_number"], words))
    want = set()
    for account, tickets in by_account.items():
        groups = [{n} for n, _ in tickets]
        for i, (a, words) in enumerate(tickets):
            for b, others in tickets[:i]:
                if 10 * len(words & others) >= 7 * len(words | others):
                    joined = [g for g in groups if a in g or b in g]
                    groups = [g for g in groups if g not in joined] + [set().union(*joined)]
        want |= {(account, min(g), len(g), tuple(sorted(g))) for g in groups if len(g) > 1}
    got = [(r[0], r[1], r[2], tuple(r[3])) for r in accounts.untyped_recurring_issues(spark, data_dir).collect()]
    assert set(got) == want and len(got) == len(want) > 0
