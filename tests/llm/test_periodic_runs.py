"""Periodic runs against a brute-force search over all starts and periods. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from ticketlens.llm import periodic_runs


def all_runs(words, min_length, min_repeats):
    """Every maximal stretch with period q, kept under its smallest period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            found.setdefault((i, end + q - i), q)
            i = end
    return sorted((s, n, q) for (s, n), q in found.items() if n >= max(min_length, min_repeats * q))


def collapse(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (9, 3)])
def test_equals_brute_force(limits):
    rng = random.Random(3)
    for _ in range(1500):
        symbols = rng.choices(range(rng.choice([1, 2, 3])), k=rng.randint(0, 40))
        if rng.random() < 0.5:
            symbols = symbols[:9] + symbols[5 : 5 + rng.randint(1, 5)] * rng.randint(2, 7) + symbols[9:]
        got = [tuple(r) for r in periodic_runs.find_runs(np.array(symbols, np.int64), *limits).tolist()]
        assert got == all_runs(symbols, *limits)


def test_reports_texts_of_all_shapes(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "la " * 7, "a b c " * 5, "x y x y x y x", "na\tna\nna na na na batman", "é ü " * 30000]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(80)]
    rows = [(i if i != 3 else None, text, "clash") for i, text in enumerate(texts)]
    rows += [rows[4], rows[4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    got = sorted((tuple(r) for r in periodic_runs.report_runs(docs).collect()), key=str)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text, _ in rows:
        words = [w for w in (text or "").encode().split()]
        runs = [(0, 60000, 2)] if len(words) == 60000 else all_runs(words, 6, 4)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None,) * 3
        want.append((
            doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            digest("".join(f"{s},{n},{q}\n" for s, n, q in runs)), digest(collapse([w.decode() for w in words], runs)),
        ))
    assert got == sorted(want, key=str)
    assert periodic_runs.report_runs(docs.limit(0)).count() == 0


def test_block_borders_part_no_runs(monkeypatch):
    import pandas as pd

    texts = pd.Series(["a b " * 9, None, "c " * 50, "c " * 8, "d e f"])
    whole = periodic_runs._runs_of(texts, 6, 4)
    monkeypatch.setattr(periodic_runs, "BLOCK", 10)
    assert whole.map(str).equals(periodic_runs._runs_of(texts, 6, 4).map(str))
    assert [list(n) for n in whole["length"]] == [[18], [], [50], [8], []]
