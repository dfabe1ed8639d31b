"""Resumed runs, the meeting digest and the prompt audit."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.rows import assert_same, read_reply, spark_rows
from tests.test_outcomes import rows_of
from ticketlens.operators import inference
from ticketlens.plans import detection, recommending, reviewing, reviewing_sql, trends
from ticketlens.streaming.answers import AnswerLog


def noting_model(folder):
    """A model that notes each call in a file and refuses some prompts."""

    def model(system, prompt, temperature, max_tokens):
        with open(os.path.join(folder, "calls"), "a") as fh:
            fh.write(prompt + "\n")
        if prompt.endswith("7"):
            raise inference.ModelCallError(400, "refused")
        return f"re {prompt}"

    return model


def test_only_unanswered_prompts_are_asked(spark, tmp_path):
    folder = str(tmp_path)
    model = noting_model(folder)
    calls = lambda: Counter(open(os.path.join(folder, "calls")).read().split("\n")[:-1])
    prompts = spark.createDataFrame([(i, f"p{i}") for i in range(20)] + [(99, "p1")], "i long, prompt string")
    log = AnswerLog(spark, os.path.join(folder, "answers"))
    first = log.ask(prompts.where("i < 10"), model, None, os.path.join(folder, "one"), batch=2)
    assert {r.i: r.reply for r in first.collect()} == {i: None if i == 7 else f"re p{i}" for i in range(10)}
    assert calls() == {f"p{i}": 1 for i in range(10)}
    log.ask(prompts.where("i < 10"), model, None, os.path.join(folder, "one"), batch=2)
    assert calls()["p7"] == 1  # a run that goes on does not repeat a call that failed for good
    second = log.ask(prompts, model, None, os.path.join(folder, "two"), batch=3)
    assert {r.i: r.reply for r in second.collect()} == {i: None if i in (7, 17) else f"re p{i}" for i in range(20)} | {99: "re p1"}
    assert calls() == {f"p{i}": 2 if i == 7 else 1 for i in range(20)}


def test_a_stopped_run_loses_one_batch_at_most(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    model = noting_model(folder)
    prompts = spark.createDataFrame([(f"p{i}",) for i in range(10, 17)], "prompt string").coalesce(1)
    log = AnswerLog(spark, os.path.join(folder, "answers"))
    append, stored = log.table.append, []

    def breaks_off(rows, label=None):
        if len(stored) == 2:
            raise RuntimeError("stopped")
        stored.append(label)
        return append(rows, label)

    monkeypatch.setattr(log.table, "append", breaks_off)
    with pytest.raises(Exception, match="stopped"):
        log.ask(prompts, model, None, os.path.join(folder, "run"), batch=1)
    monkeypatch.setattr(log.table, "append", append)
    assert log.replies().count() == 2
    done = log.ask(prompts, model, None, os.path.join(folder, "run"), batch=1)
    assert done.where("reply is not null").count() == 7
    made = Counter(open(os.path.join(folder, "calls")).read().split())
    assert len(made) == 7 and made.total() <= 8


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_prompt_audit(spark, request, where):
    data_dir = request.getfixturevalue(where)
    audit = reviewing.prompt_audit(spark, data_dir)
    assert_same(audit.drop("outcome"), reviewing_sql.PROMPT_AUDIT_SQL, data_dir)
    outcomes = {r.request_id: r.outcome for r in recommending.model_call_outcomes(spark, data_dir).collect()}
    rows = audit.collect()
    assert all(r.outcome == outcomes.get(r.request_id) for r in rows) and any(r.missing for r in rows) and any(r.changed for r in rows)


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
def test_meeting_digest(spark, request, where):
    data_dir = request.getfixturevalue(where)
    week = Counter(
        t["account"] for t in rows_of(data_dir, "tickets") if t["created"] and dt.datetime(2026, 6, 24) <= t["created"] < dt.datetime(2026, 7, 1)
    )
    top = sorted(week, key=lambda a: (-week[a], a))[:3]
    current, advice = {}, {}
    for e in sorted(rows_of(data_dir, "recommendation_cache"), key=lambda e: e["run_seq"]):
        current[e["cache_key"]] = e
    for e in sorted(current.values(), key=lambda e: e["run_seq"]):
        reply = read_reply(e["result_json"])
        if reply["parsed"] and reply["truthy"] and reply["converted"]:
            advice[e["pattern_type"], e["account"], e["issue_type"]] = (reply["recommended_action"], e["created_at"].replace(tzinfo=None))
    trend = {tuple(r[:3]): r.trend_label for r in trends.patterns_with_history(spark, data_dir).collect()}
    want = [
        (top.index(p.account) + 1, week[p.account], *p[:3], p.ticket_count, trend[tuple(p[:3])], *advice.get((p.pattern_type, p.account, p.issue_type), (None, None)))
        for p in detection.all_patterns(spark, data_dir).select("pattern_type", "account", "group_key", "issue_type", "ticket_count").collect()
        if p.account in top and p.ticket_count >= 3
    ]
    digest = reviewing.meeting_digest(spark, data_dir)
    got = spark_rows(digest.withColumn("advised_at", F.col("advised_at").cast("timestamp_ntz")))
    assert got == Counter((*row[:-1], row[-1] and row[-1].isoformat()) for row in want) and want
    text = "\n".join(r.value for r in reviewing.digest_text(digest).collect())
    assert all(f"{i}. {a} ({week[a]} tickets" in text for i, a in enumerate(top, 1) if any(p[3] == a for p in want))
