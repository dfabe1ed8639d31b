"""Daily counts and the monthly store against the plain store after the same imports."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.rows import spark_rows
from ticketlens.operators.history import history, history_from_days
from ticketlens.operators.window import Window, in_window
from ticketlens.plans import importing
from ticketlens.sources.daily_counts import DailyCounts
from ticketlens.sources.store import AppendTable
from ticketlens.sources.tables import TICKETS, read_table


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def imported(spark, data_dir, tmp_path_factory):
    """The plain store after one import of all exports."""
    run_dir = str(tmp_path_factory.mktemp("plain"))
    store = importing.seeded_store(spark, data_dir, run_dir)
    importing.run_import(spark, store, importing.export_files(spark, data_dir), importing.export_rows(spark, data_dir), run_dir)
    return store.read()


def test_history_after_import(spark, data_dir, imported):
    want = spark_rows(history(imported, Window()))
    assert spark_rows(importing.history_after_import(spark, data_dir)) == want


def test_catching_up_reads_new_appends_only(spark, data_dir, tmp_path):
    store = importing.seeded_store(spark, data_dir, str(tmp_path))
    counts = DailyCounts(spark, str(tmp_path / "counts"))
    assert counts.catch_up(store) == [store.base]
    row = ("N1", "t", "", "New", "", None, dt.datetime(2026, 6, 5), 0.0, 0.0, "", "Printer", dt.datetime(2026, 7, 1))
    added = store.append(spark.createDataFrame([row, ("N2", *row[1:6], None, *row[7:])], TICKETS))
    assert [os.path.basename(p) for p in counts.catch_up(store)] == [os.path.basename(added)]
    assert counts.catch_up(store) == []
    new = history_from_days(counts.read(), Window()).where("account = 'New' and issue_type = 'Printer'").collect()
    assert [(r.all_time_count, r.first_seen, r.recent_count) for r in new] == [(2, dt.date(2026, 6, 5), 2)]


def test_store_by_month(spark, data_dir, imported):
    month = lambda t: f"{t.created:%Y-%m}" if t.created else "undated"
    rows = imported.select("ticket_number", "created").collect()
    given = {r.ticket_number for r in read_table(spark, data_dir, "tickets").select("ticket_number").collect()}
    held, added = Counter(map(month, rows)), Counter(month(r) for r in rows if r.ticket_number not in given)
    seen = Counter(map(month, in_window(imported, Window()).select("created").collect()))
    got = [tuple(r) for r in importing.store_by_month(spark, data_dir).collect()]
    assert sorted(got) == sorted((m, n, added[m], seen[m]) for m, n in held.items())


def test_joining_small_appends_changes_no_row(spark, sf_small, tmp_path):
    tickets = read_table(spark, sf_small, "tickets")
    store = AppendTable(spark, str(tmp_path / "store"), TICKETS)
    counts = DailyCounts(spark, str(tmp_path / "counts"))
    assert store.join_small() is None
    for i in range(4):
        store.append(tickets.where(F.pmod(F.xxhash64("ticket_number"), F.lit(4)) == i), label=f"part-{i}")
    assert len(counts.catch_up(store)) == 4
    joined = store.join_small()
    assert [os.path.basename(p) for p in store.parts()] == [os.path.basename(joined)] and store.has_part("part-2")
    assert spark_rows(store.read()) == spark_rows(tickets) and counts.catch_up(store) == [] and store.join_small() is None
    store.append(tickets.limit(1), label="late")
    os.makedirs(tmp_path / "store" / "joined" / "joined-dead")  # an attempt that broke off
    assert len(store.parts()) == 2 and len(counts.catch_up(store)) == 1
    counts.table.join_small()
    store.join_small()
    assert len(store.parts()) == 1 and store.read().count() == tickets.count() + 1
    assert counts.read().agg(F.sum("tickets")).first()[0] == tickets.count() + 1
