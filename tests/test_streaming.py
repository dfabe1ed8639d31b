"""Streaming jobs on small invented tickets: late arrivals, ties and a restart."""

import datetime as dt
import os
from ticketlens.sources.tables import TICKETS
from ticketlens.streaming import answers, bursts

UTC = dt.timezone.utc


def _ticket(number, account, created, imported):
    # made-up ticket rows for the test
    return (number, "t", "d", account, "Kim", "Complete", created, 0.0, 0.0, "Jam", "Printer", imported)


def _land(spark, rows, folder, name):
    staged = os.path.join(folder, "stage-" + name)
    spark.createDataFrame(rows, TICKETS).coalesce(1).write.parquet(staged)
    part = [p for p in os.listdir(staged) if p.endswith(".parquet")][0]
    os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
    os.rename(os.path.join(staged, part), os.path.join(folder, "landing", name + ".parquet"))


def test_burst_alerts_count_late_tickets_and_survive_restart(spark, tmp_path):
    folder = str(tmp_path)
    day = dt.datetime(2026, 4, 3, 9, 0)
    week1 = dt.datetime(2026, 4, 4, 12, 0, tzinfo=UTC)
    months_later = dt.datetime(2026, 9, 1, 12, 0, tzinfo=UTC)
    work = os.path.join(folder, "work")
    _land(spark, [
        _ticket("A1", "Acme", day, week1),
        _ticket("A2", "Acme", day, week1),
        _ticket("B1", "Birch", day, week1),
        _ticket("U1", "Acme", None, week1),
    ], folder, "01")
    query = bursts.start_burst_alerts(spark, os.path.join(folder, "landing"), work)
    query.processAllAvailable()
    assert bursts.current_alerts(spark, work).count() == 0
    query.stop()
    # two tickets of the same day arrive months later with the same import time;
    # the earlier ticket number is the third arrival
    _land(spark, [
        _ticket("A4", "Acme", day, months_later),
        _ticket("A3", "Acme", day, months_later),
    ], folder, "02")
    query = bursts.start_burst_alerts(spark, os.path.join(folder, "landing"), work)
    query.processAllAvailable()
    query.stop()
    alerts = [(r.account, str(r.burst_date), r.ticket_count, r.alerted_at) for r in bursts.current_alerts(spark, work).collect()]
    assert alerts == [("Acme", "2026-04-03", 4, months_later.replace(tzinfo=None))]


def test_waiting_files_take_one_batch(spark, tmp_path):
    folder, work = str(tmp_path), str(tmp_path / "work")
    day, imported = dt.datetime(2026, 4, 3, 9, 0), dt.datetime(2026, 4, 4, 12, 0, tzinfo=UTC)
    for name in ("01", "02", "03"):
        _land(spark, [_ticket("A" + name, "Acme", day, imported)], folder, name)
    query = bursts.start_burst_alerts(spark, os.path.join(folder, "landing"), work)
    query.processAllAvailable()
    query.stop()
    assert len(bursts.updates_table(spark, os.path.join(work, "alerts")).appends()) == 1
    assert [r.ticket_count for r in bursts.current_alerts(spark, work).collect()] == [3]


def test_burst_alerts_keep_their_time_and_need_no_state_store(spark, tmp_path):
    folder, work = str(tmp_path), str(tmp_path / "work")
    day, later = dt.datetime(2026, 4, 3, 9, 0), dt.datetime(2026, 4, 3, 23, 59)
    hours = [dt.datetime(2026, 4, 4, hour, tzinfo=UTC) for hour in range(8)]
    batches = [
        [("Acme", day, 0), ("Birch", day, 0), ("Birch", day, 0), ("Cedar", day, 2), ("Cedar", later, 1), ("Cedar", day, 0), ("Cedar", day, 3)],
        [("Acme", later, 5), ("Acme", day, 4), ("Acme", day, 6), ("Birch", day, 5), ("Birch", day, 4)],
        [("Acme", day, 7), ("Cedar", day, 7)],
    ]
    query = bursts.start_burst_alerts(spark, os.path.join(folder, "landing", "*"), work)
    for number, batch in enumerate(batches):
        rows = [_ticket(f"{number}-{place}", account, created, hours[hour]) for place, (account, created, hour) in enumerate(batch)]
        spark.createDataFrame(rows, TICKETS).write.parquet(os.path.join(folder, f"stage-{number}"))
        os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
        os.rename(os.path.join(folder, f"stage-{number}"), os.path.join(folder, "landing", str(number)))
        query.processAllAvailable()
    progress = query.recentProgress
    query.stop()
    alerts = {(r.account, r.ticket_count, r.alerted_at.hour) for r in bursts.current_alerts(spark, work).collect()}
    assert alerts == {("Acme", 5, 5), ("Birch", 4, 4), ("Cedar", 5, 2)}
    assert progress and not any(p["stateOperators"] for p in progress)


def test_many_prompts_are_asked_in_few_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(answers, "MOST_BATCHES", 2)
    prompts = spark.createDataFrame([(f"question {i}",) for i in range(12)], "prompt string")
    log = answers.AnswerLog(spark, str(tmp_path / "answers"))
    found = log.ask(prompts, lambda system, prompt, temperature, max_tokens: prompt.upper(), None, str(tmp_path / "run"), batch=1)
    assert {(r.prompt, r.reply) for r in found.collect()} == {(f"question {i}", f"QUESTION {i}") for i in range(12)}
    assert len(log.table.appends()) <= 2
