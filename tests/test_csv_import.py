"""Importing export CSV files end to end. The exports below are made up for the test."""

import datetime as dt
import os
import threading

from ticketlens.plans import importing
from ticketlens.sources.store import AppendTable
from ticketlens.sources.tables import TICKETS

EXPORT_A = (
    "\ufeffTicket Number, Title ,Description,Account,Resources,Status,Created,Total Hours Worked,Billed Hours,"
    "Sub-Issue Type,Issue Type,Queue\n"
    'C01, Paper jam ,"line one\nline ""two"", end", Acme ,Lee (primary); Kim,Complete,04/01/2026 11:00 PM,1.5,abc,'
    " Jam , Printer ,Desk\n"
    "C02,N/A,,,,Complete,04/02/2026 09:05 AM,,0.25,,,Desk\n"
    'C03,Blank account,x,"  ",Kim,Complete,not a date,"1,200",0,VPN,Network,Desk\n'
    "C04,Mailbox full,x,Acme,Kim,Complete,04/03/2026 10:00 AM,0,0,Quota,Email,Desk\n"
    "C05,Odd link,x,Acme,Kim,Complete,04/03/2026 10:00 AM,0,0,PHISH,Security,Desk\n"
    "C06,Lower case,x,Acme,Kim,Complete,04/03/2026 10:00 AM,0,0,phish,email,Desk\n"
    "C01,Second copy,x,Acme,Kim,Complete,04/04/2026 10:00 AM,0,0,Jam,Printer,Desk\n"
)
EXPORT_B = (
    "Title,Ticket Number,Description,Account,Resources,Status,Created,Total Hours Worked,Billed Hours,Issue Type,"
    "Sub-Issue Type\n"
    "Third copy,C01,x,Acme,Kim,Complete,2026-04-05 10:00:00,0,0,Printer,Jam\n"
    "New one,C07,x,Birch,Ray,Complete,2026-04-06 10:00:00,0,0,Network,Wifi\n"
)
EXPORT_BAD = (
    "Title,Ticket Number,Description,Account,Resources,Status,Created,Total Hours Worked,Billed Hours,"
    "Sub-Issue Type\n"
    "Third copy,C01,x,Acme,Kim,Complete,2026-04-05 10:00:00,0,0,Jam\n"
)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_import_and_reimport(spark, tmp_path):
    folder = str(tmp_path)
    a = _write(folder, "export_a.csv", EXPORT_A)
    bad = _write(folder, "export_bad.csv", EXPORT_BAD)
    b = _write(folder, "export_b.csv", EXPORT_B)
    store = AppendTable(spark, os.path.join(folder, "store"), TICKETS)
    report = {
        r.file_name: (r.status, r.new_tickets, r.skipped, r.error)
        for r in importing.import_csv(spark, [a, bad, b], store, os.path.join(folder, "run1")).collect()
    }
    assert report == {
        "export_a.csv": ("ok", 4, 1, None),
        "export_bad.csv": ("error", 0, 0, "Issue Type"),
        "export_b.csv": ("ok", 1, 1, None),
    }
    stored = {r.ticket_number: r for r in store.read().collect()}
    assert sorted(stored) == ["C01", "C02", "C03", "C06", "C07"]
    c01, c02, c03 = stored["C01"], stored["C02"], stored["C03"]
    assert (c01.title, c01.account, c01.description) == ("Paper jam", "Acme", 'line one\nline "two", end')
    assert (c01.created, c01.total_hours, c01.billed_hours) == (dt.datetime(2026, 4, 1, 23, 0), 1.5, 0.0)
    assert (c02.title, c02.account, c02.total_hours, c02.billed_hours) == ("", "Unknown", 0.0, 0.25)
    assert (c03.account, c03.created, c03.total_hours) == ("", None, 0.0)
    again = importing.import_csv(spark, [a], store, os.path.join(folder, "run2")).collect()
    assert [(r.new_tickets, r.skipped) for r in again] == [(0, 5)]


def test_merge_keeps_last_copy(spark, tmp_path):
    folder = str(tmp_path)
    a = _write(folder, "export_a.csv", EXPORT_A)
    b = _write(folder, "export_b.csv", EXPORT_B)
    merged = {r.ticket_number: r.title for r in importing.merge_csv(spark, [a, b]).collect()}
    assert len(merged) == 5 and merged["C01"] == "Third copy"


def test_rerun_on_grown_store_adds_nothing(spark, sf_mid, tmp_path):
    from ticketlens.sources.tables import table_path

    store = AppendTable(spark, str(tmp_path / "store"), TICKETS, base=table_path(sf_mid, "tickets"))
    files, rows = importing.export_files(spark, sf_mid), importing.export_rows(spark, sf_mid)
    first = importing.run_import(spark, store, files, rows, str(tmp_path / "run1")).collect()
    again = importing.run_import(spark, store, files, rows, str(tmp_path / "run2")).collect()
    assert sum(r.new_tickets for r in first) > 0
    assert all(r.new_tickets == 0 for r in again)
    stored = store.read()
    assert stored.count() == stored.select("ticket_number").distinct().count()


HEADER = "Ticket Number,Title,Description,Account,Resources,Status,Created,Total Hours Worked,Billed Hours,Sub-Issue Type,Issue Type"


def test_odd_headers_and_file_names(spark, tmp_path):
    quoted = ",".join(f'"{name}"' for name in HEADER.split(","))
    with_comma = '"Contact, Name",' + HEADER
    line = "{},Jam,{},Acme,Lee,Complete,2026-04-05 10:00:00,0,0,Jam,Printer\n"
    for folder in ("m1", "m2"):
        os.makedirs(tmp_path / folder)
    paths = [
        _write(tmp_path, "a+b 100%.csv", f"{quoted}\n" + line.format("D01", "one")),
        _write(tmp_path, "comma.csv", f"{with_comma}\nKim," + line.format("D02", "two")),
        _write(tmp_path / "m1", "export.csv", f"{HEADER}\n" + line.format("D03", "three")),
        _write(tmp_path / "m2", "export.csv", f"{HEADER}\n" + line.format("D04", "four")),
    ]
    store = AppendTable(spark, str(tmp_path / "store"), TICKETS)
    report = importing.import_csv(spark, [*paths, paths[0]], store, str(tmp_path / "run")).collect()
    assert [(r.status, r.new_tickets) for r in report] == [("ok", 1)] * 4
    stored = sorted((r.ticket_number, r.description, r.account) for r in store.read().collect())
    assert stored == [("D01", "one", "Acme"), ("D02", "two", "Acme"), ("D03", "three", "Acme"), ("D04", "four", "Acme")]


def test_append_after_an_attempt_that_broke_off(spark, tmp_path):
    store = AppendTable(spark, str(tmp_path), TICKETS)
    os.makedirs(tmp_path / "appends" / "epoch-1-dead")
    store.append(spark.createDataFrame([], TICKETS), label="epoch-1")
    assert store.has_part("epoch-1") and not store.has_part("epoch-2")
    assert store.read().count() == 0


def test_unreadable_files_do_not_stop_the_others(spark, tmp_path):
    line = "{},Jam,text,Acme,Lee,Complete,2026-04-05 10:00:00,0,0,Jam,Printer\n"
    good = [_write(tmp_path, f"{name}.csv", f"{HEADER}\n" + line.format(name)) for name in ("E01", "E02")]
    damaged = _write(tmp_path, "damaged.csv", f"{HEADER}\n" + line.format("E02"))
    with open(damaged, "ab") as fh:
        fh.write(line.format("E03").encode() + b"\xff")
    os.makedirs(tmp_path / "folder.csv")
    paths = [str(tmp_path / "missing.csv"), good[0], damaged, str(tmp_path / "folder.csv"), _write(tmp_path, "empty.csv", ""), good[1]]
    store = AppendTable(spark, str(tmp_path / "store"), TICKETS)
    report = importing.import_csv(spark, paths, store, str(tmp_path / "run")).collect()
    assert {r.file_name: (r.status, r.new_tickets, r.error, r.unreadable) for r in report} == {
        "missing.csv": ("error", 0, "no such file", True),
        "E01.csv": ("ok", 1, None, False),
        "damaged.csv": ("error", 0, "not UTF-8 text", True),
        "folder.csv": ("error", 0, "a folder, not a file", True),
        "empty.csv": ("error", 0, "an empty file", True),
        "E02.csv": ("ok", 1, None, False),
    }
    assert sorted(r.ticket_number for r in store.read().collect()) == ["E01", "E02"]
    nothing = importing.import_csv(spark, [paths[0]], store, str(tmp_path / "again")).collect()
    assert [(r.file_name, r.status) for r in nothing] == [("missing.csv", "error")]


def test_any_number_of_headers_is_read_in_one_scan(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameReader

    scans, read_csv = [], DataFrameReader.csv
    monkeypatch.setattr(DataFrameReader, "csv", lambda self, *args, **options: scans.append(1) or read_csv(self, *args, **options))
    names = HEADER.split(",")
    paths = []
    for turn in range(len(names)):
        turned = [*names[turn:], *["Extra"] * (turn % 3), *names[:turn]]
        cells = {"Ticket Number": f"F{turn:02d}", "Account": f"Account {turn}", "Title": "Jam"}
        record = ",".join(cells.get(name, "") for name in turned)
        paths.append(_write(tmp_path, f"{turn:02d}.csv", f"{','.join(turned)}\n{record}\n"))
    store = AppendTable(spark, str(tmp_path / "store"), TICKETS)
    report = importing.import_csv(spark, paths, store, str(tmp_path / "run")).collect()
    assert [r.new_tickets for r in report] == [1] * len(names) and len(scans) == 1
    stored = sorted((r.ticket_number, r.account, r.title) for r in store.read().collect())
    assert stored == [(f"F{turn:02d}", f"Account {turn}", "Jam") for turn in range(len(names))]
