"""Order-insensitive comparison of Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter

import duckdb

TABLES = ["tickets", "export_rows", "export_files", "recommendation_cache", "model_calls", "model_prompts"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if v == 0 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(x) for x in row) for row in rows)


def assert_same(df, sql: str, data_dir: str):
    got = spark_rows(df)
    want = duck_rows(sql, data_dir)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )


def read_reply(text):
    """What a reply text says, read independently of the library: fields, or ``parsed`` False."""
    body = (text or "").strip()
    if body.startswith("```"):
        fenced = re.fullmatch(r"```[^\n]*(?:\n(.*?))?(?:\n[^\S\n]*```)?", body, re.S)
        body = fenced.group(1) or ""
    try:
        reply = json.loads(body)
    except ValueError:
        reply = None
    if not isinstance(reply, dict):
        return {"parsed": False, "truthy": bool(reply), "converted": False}
    estimate = reply.get("estimated_monthly_tickets_prevented", 0)
    try:
        estimate = int(estimate)
    except (TypeError, ValueError):
        estimate = None
    plain = lambda v: v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return {
        "parsed": True,
        "truthy": bool(reply),
        "converted": estimate is not None,
        "estimate": estimate,
        "pattern_summary": plain(reply.get("pattern_summary", "")),
        "root_cause": plain(reply.get("root_cause", "")),
        "recommendation_type": plain(reply.get("recommendation_type", "process_change")),
        "recommended_action": plain(reply.get("recommended_action", "")),
        "priority": plain(reply.get("priority", "medium")),
    }
