"""Change points, bursts by pauses and monthly summaries against plain loops over all tickets."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_outcomes import rows_of
from ticketlens.operators import changes
from ticketlens.plans import detection, summaries, trends
from ticketlens.streaming import sessions

AS_OF = dt.date(2026, 7, 1)


def all_splits(weekly):
    """Gain of every split of a list of weekly counts."""
    n, weeks = sum(weekly), len(weekly)
    part = lambda k, w: k * math.log(k / w) if k else 0.0
    return [part(sum(weekly[:w]), w) + part(sum(weekly[w:]), weeks - w) - part(n, weeks) for w in range(1, weeks)]


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_change_points_equal_trying_every_split(spark, request, where):
    data_dir = request.getfixturevalue(where)
    days = defaultdict(list)
    for t in detection.tickets(spark, data_dir).select("account", "issue_type", "created").collect():
        if t.created and t.created.date() < AS_OF:
            ago = ((AS_OF - t.created.date()).days - 1) // 7
            days[t.account, "(multiple)"].append(ago)
            if t.issue_type not in ("", "(multiple)"):
                days[t.account, t.issue_type].append(ago)
    weeks = max(map(max, days.values())) + 1
    want = {}
    for scope, agos in days.items():
        counts = Counter(agos)
        weekly = [counts[weeks - 1 - i] for i in range(weeks)]
        gains = all_splits(weekly)
        if max(gains) > 1e-6:
            w = next(w for w, gain in enumerate(gains, 1) if gain >= max(gains) - 1e-6)
            want[scope] = (AS_OF - dt.timedelta(7 * (weeks - w)), gains[w - 1], sum(weekly[:w]) / w, sum(weekly[w:]) / (weeks - w))
    got = {(r[0], r[1]): tuple(r[2:]) for r in trends.volume_change_points(spark, data_dir).collect()}
    assert got.keys() == want.keys() and len(want) > 20
    assert all(got[s][0] == want[s][0] and got[s][1:] == pytest.approx(want[s][1:], abs=1e-7) for s in want)


def test_steady_scopes_have_no_change(spark):
    rows = [("a", "x", dt.datetime(2026, 6, 30) - dt.timedelta(weeks=i)) for i in range(8)] + [("a", "x", None), ("a", "x", dt.datetime(2026, 7, 1))]
    rows += [("b", "", dt.datetime(2026, 6, 30)), ("b", "(multiple)", dt.datetime(2026, 6, 30))]
    tickets = spark.createDataFrame(rows, "account string, issue_type string, created timestamp_ntz")
    found = changes.change_points(changes.weekly_counts(tickets, AS_OF), AS_OF).collect()
    assert [(r.account, r.issue_type, r.change_week, r.before_rate, r.after_rate) for r in found] == [("b", "(multiple)", dt.date(2026, 6, 24), 0, 2)]
    assert changes.change_points(changes.weekly_counts(tickets.limit(0), AS_OF), AS_OF).count() == 0


def plain_bursts(tickets, gap, least=3):
    by_account, out = defaultdict(list), set()
    for account, created in tickets:
        if created is not None:
            by_account[account].append(created)
    for account, times in by_account.items():
        run = []
        for at in [*sorted(times), dt.datetime.max]:
            if run and at - run[-1] > gap:
                if len(run) >= least:
                    out.add((account, run[0], run[-1], len(run), len({t.date() for t in run})))
                run = []
            run.append(at)
    return out


def test_bursts_in_any_order_of_arrival(spark):
    rng = random.Random(9)
    start = dt.datetime(2026, 3, 1)
    tickets = [(rng.choice(["a", "a", "b", ""]), start + dt.timedelta(minutes=30 * rng.randint(0, 900))) for _ in range(400)] + [("a", None)]
    schema = "account string, created timestamp_ntz"
    for hours in (1, 2, 24):
        want = plain_bursts(tickets, dt.timedelta(hours=hours))
        rng.shuffle(tickets)
        parts = [sessions.runs_of(spark.createDataFrame(tickets[i::4], schema), hours) for i in range(4)]
        merged = sessions.merge_runs(parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]), hours)
        got = [tuple(r) for r in sessions.bursts_of(merged).collect()]
        assert set(got) == want and len(got) == len(want)
    assert any(days > 1 for *_, days in want)
    with pytest.raises(ValueError):
        sessions.runs_of(spark.createDataFrame(tickets, schema), 25)


def test_a_late_ticket_joins_two_bursts_after_a_restart(spark, sf_small, tmp_path):
    at = lambda hour, minute=0: dt.datetime(2026, 3, 1, 20) + dt.timedelta(hours=hour, minutes=minute)
    blank = detection.tickets(spark, sf_small).limit(1)

    def land(name, *times):
        rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").crossJoin(blank)
        rows.withColumns({"created": F.col("t"), "account": F.lit("a")}).drop("t").coalesce(1).write.mode("append").parquet(str(tmp_path / "landing" / name))

    def catch_up():
        query = sessions.start_burst_sessions(spark, str(tmp_path / "landing" / "*"), str(tmp_path / "work"))
        query.processAllAvailable()
        query.stop()
        return sorted(tuple(r) for r in sessions.current_bursts(spark, str(tmp_path / "work")).collect())

    land("one", at(0), at(1), at(2), at(6), at(7), at(8))
    assert catch_up() == [("a", at(0), at(2), 3, 1), ("a", at(6), at(8), 3, 1)]
    land("two", at(4), None)
    assert catch_up() == [("a", at(0), at(8), 7, 2)]
    assert catch_up() == [("a", at(0), at(8), 7, 2)]


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_monthly_summaries_keep_their_bounds(spark, request, where):
    data_dir = request.getfixturevalue(where)
    per_month, technicians = defaultdict(Counter), defaultdict(set)
    contact = {r.ticket_number: r.contact for r in detection.primary_resource(spark, data_dir).collect()}
    for t in rows_of(data_dir, "tickets"):
        if t["created"] is not None:
            month = t["created"].date().replace(day=1)
            per_month[month][t["account"]] += 1
            technicians[month] |= {contact[t["ticket_number"]]} - {""}
    shares = {(m, a): n / counts.total() for m, counts in per_month.items() for a, n in counts.items()}
    top = {(r.month, r.account): r for r in summaries.monthly_top_accounts(spark, data_dir).collect()}
    assert {k for k, s in shares.items() if s >= 0.03} <= top.keys() <= {k for k, s in shares.items() if s >= 0.01}
    assert all(abs(r.share_estimate - shares[k]) <= 0.005 and r.month_tickets == per_month[k[0]].total() for k, r in top.items())
    rows = summaries.monthly_activity(spark, data_dir).collect()
    assert {r.month: r.tickets for r in rows} == {m: c.total() for m, c in per_month.items()}
    for r in rows:
        now, before = per_month[r.month].keys(), per_month.get((r.month - dt.timedelta(1)).replace(day=1), {}).keys()
        assert r.accounts_estimate == pytest.approx(len(now), rel=0.05)
        assert r.technicians_estimate == pytest.approx(len(technicians[r.month]), rel=0.05)
        both, either = len(now & before), len(now | before)
        assert abs(r.returning_estimate - both) <= (0.05 * both if both >= 0.1 * either else 0.01 * either)
