"""Hand-computed expectations on a small invented ticket set.

The tickets below are made up for the test; as_of 2026-05-01 with a 30-day
window puts the window start at 2026-04-01 and the prior period at 2026-03-02.
"""

import datetime as dt
import os
import tempfile

import pytest

from ticketlens.operators.window import Window
from ticketlens.plans import detection, evidence, recommending, trends
from ticketlens.sources.tables import TICKETS

AS_OF = Window(as_of=dt.date(2026, 5, 1), days=30)

ROWS = [
    ("T01", "Acme", "Printer", "Jam", "Lee (primary); Kim", "2026-04-01 23:00:00", "aaaaa"),
    ("T02", "Acme", "Printer", "Jam", "Lee (primary)", "2026-04-03 01:00:00", "aaaaaaaaa"),
    ("T03", "Acme", "Printer", "Driver", "Kim; Lee (primary)", "2026-04-03 09:00:00", "a"),
    ("T04", "Acme", "Printer", "Jam", "Kim", "2026-04-03 17:00:00", "aaaaa"),
    ("T05", "Acme", "", "", "", "2026-04-03 18:00:00", "aa"),
    ("T06", "Acme", "Network", "VPN", "Lee (Primary)", "2026-04-20 10:00:00", "aa"),
    ("T07", "Birch", "Network", "VPN", "Kim; Ray", "2026-04-10 08:00:00", "aa"),
    ("T08", "Birch", "Network", "Wifi", "Kim", "2026-04-24 08:00:00", "aa"),
    ("T09", "Acme", "Printer", "Jam", "Lee", "2026-03-02 00:00:00", "aa"),
    ("T10", "Acme", "Printer", "Jam", "Lee", "2026-03-31 23:59:59", "aa"),
    ("T11", "Acme", "Printer", "Jam", "Lee", "2025-11-05 12:00:00", "aa"),
    ("T12", "Acme", "Network", "VPN", "Lee", "2026-03-01 23:59:59", "aa"),
]


@pytest.fixture(scope="module")
def golden_dir(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    imported = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = [
        (n, "title " + n, d, a, r, "Complete", dt.datetime.fromisoformat(c), 0.0, 0.0, s, i, imported)
        for n, a, i, s, r, c, d in ROWS
    ]
    spark.createDataFrame(rows, TICKETS).write.parquet(os.path.join(folder, "tickets.parquet"))
    return folder


def test_ranked_patterns(spark, golden_dir):
    got = [
        (r.rank, r.pattern_type, r.account, r.group_key, r.ticket_count, r.unique_contacts,
         r.recurrence_rate, r.account_noise_ratio)
        for r in detection.top_patterns(spark, golden_dir, AS_OF).orderBy("rank").collect()
    ]
    assert got == [
        (1, "recurring_issue", "Acme", "Printer", 4, 4, 28.0, 0.667),
        (2, "same_day_burst", "Acme", "2026-04-03", 4, 4, 28.0, 0.667),
        (3, "repeat_contact", "Acme", "Lee", 3, 3, 21.0, 0.5),
        (4, "recurring_issue", "Birch", "Network", 2, 2, 1.0, 1.0),
        (5, "repeat_contact", "Birch", "Kim", 2, 2, 1.0, 1.0),
    ]
    ages = {
        (r.pattern_type, r.group_key): r.cluster_age_days
        for r in detection.all_patterns(spark, golden_dir, AS_OF).collect()
    }
    assert ages[("recurring_issue", "Printer")] == 1
    assert ages[("same_day_burst", "2026-04-03")] == 0
    assert ages[("recurring_issue", "Network")] == 14


def test_significance_gate(spark, golden_dir):
    ranks = [r.rank for r in detection.significant_patterns(spark, golden_dir, AS_OF).collect()]
    assert sorted(ranks) == [1, 2, 3]


def test_history_scopes(spark, golden_dir):
    hist = {
        (r.account, r.issue_type): r
        for r in trends.history_trend(spark, golden_dir, AS_OF).collect()
    }
    printer = hist[("Acme", "Printer")]
    assert (printer.all_time_count, str(printer.first_seen), printer.recent_count, printer.prior_count) == (
        7, "2025-11-05", 4, 2,
    )
    assert printer.trend == "INCREASING"
    assert printer.trend_label == "+100.0% vs prior 30-day period (INCREASING)"
    whole = hist[("Acme", "(multiple)")]
    assert (whole.all_time_count, whole.recent_count, whole.prior_count, whole.trend_pct) == (10, 6, 2, 200.0)
    birch = hist[("Birch", "Network")]
    assert (birch.prior_count, birch.trend, birch.trend_pct) == (0, "NEW", None)
    assert ("Acme", "") not in hist


def test_breakdowns(spark, golden_dir):
    rows = detection.pattern_breakdown(spark, golden_dir, AS_OF).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.pattern_type, r.group_key), []).append((r.pos, r.label, r.n))
    assert sorted(by_key[("recurring_issue", "Printer")]) == [(1, "Jam", 3), (2, "Driver", 1)]
    assert sorted(by_key[("same_day_burst", "2026-04-03")]) == [(1, "Printer", 3), (2, "", 1)]


def test_sample_order(spark, golden_dir):
    rows = evidence.representative_sample(spark, golden_dir, AS_OF).collect()
    printer = sorted((r.pick, r.ticket_number) for r in rows if r.group_key == "Printer")
    assert [t for _, t in printer] == ["T02", "T03", "T01", "T04"]
    two = evidence.representative_sample(spark, golden_dir, AS_OF, k=2).collect()
    assert sorted((r.pick, r.ticket_number) for r in two if r.group_key == "Printer") == [(1, "T02"), (2, "T03")]


def test_fingerprint(spark, golden_dir):
    rows = recommending.pattern_fingerprint(spark, golden_dir, AS_OF, model="m1").collect()
    fp = {(r.pattern_type, r.group_key): r.fingerprint for r in rows}
    assert fp[("recurring_issue", "Printer")] == "7fce209a7ef36ec9e4cb46dd625c8c1e03fe2a7a21e3a051264c8dabf48127a5"


def test_empty_window_gives_no_rows(spark, golden_dir, tmp_path):
    from ticketlens.plans import analyze

    future = Window(as_of=dt.date(2030, 1, 1), days=30)
    rows = analyze.analyze(spark, detection.tickets(spark, golden_dir).where("created IS NOT NULL"), str(tmp_path), future)
    assert rows.collect() == []
    assert spark.read.parquet(str(tmp_path / "overview")).collect()[0].tickets == 0
    assert detection.top_patterns(spark, golden_dir, future).count() == 0


def test_window_parameters(spark, golden_dir):
    same = Window.starting(dt.date(2026, 4, 1), as_of=dt.date(2026, 5, 1))
    assert same.start == AS_OF.start and same.length_days == 30
    ranks = [r.rank for r in detection.top_patterns(spark, golden_dir, same).collect()]
    assert sorted(ranks) == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        Window(days=30, since=dt.date(2026, 4, 1))
    with pytest.raises(ValueError):
        Window(days=0)
    with pytest.raises(ValueError):
        detection.top_patterns(spark, golden_dir, AS_OF, top=0)
