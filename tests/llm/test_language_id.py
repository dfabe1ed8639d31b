"""Language identification: hand-computed costs, held-out accuracy and odd rows. All texts are made up for the tests."""

import math
import os
import random
from collections import Counter

import pandas as pd
import pytest

from ticketlens.llm import language_id

SYLLABLES = {"xa": ["ka", "to", "mi", "re", "su"], "xb": ["ble", "thr", "ing", "ound", "ea"], "xc": ["ße", "ü", "sch", "ein", "zt"]}


def sentence(rng, lang, n=12):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def test_entries_equal_plain_counts(spark):
    texts = [("a", "Ab, ab c!"), ("b", "ab  d-d"), ("a", None), ("a", "é1é")]
    want = Counter()
    for lang, text in texts:
        for word, n in language_id.count_words(text).items():
            want[lang, 0, word] += n
            for size in range(1, language_id.LONGEST + 1):
                for i in range(len(word) + 3 - size):
                    want[lang, size, f" {word} "[i : i + size]] += n
    got = language_id.count_entries(spark.createDataFrame(texts, "lang string, text string")).collect()
    assert {(r.lang, r.size, r.entry): r.n for r in got} == want


def test_known_words_first_then_shorter_n_grams():
    counts = [("a", 0, "sun", 3), ("a", 0, "moon", 1), ("b", 0, "sol", 1), ("b", 3, "olo", 1), ("a", 2, "oo", 1), ("b", 2, "oo", 3), ("b", 2, "lo", 1)]
    model = language_id.build(pd.DataFrame(counts, columns=["lang", "size", "entry", "n"]))
    p = language_id.PENALTY
    cost = lambda word: model.costs[model.entries_of(word)].mean(0).tolist()
    assert cost("solo") == [p, 0.0]
    assert cost("boo") == pytest.approx([0.0, -math.log10(0.75)])
    assert cost("loo") == pytest.approx([p / 2, (-math.log10(0.75) - math.log10(0.25)) / 2])
    assert model.entries_of("xyz") == []
    lang, score = model.predict("Sun sun sol")
    costs = [(2 * -math.log10(0.75) + p) / 3, 2 * p / 3]
    assert lang == "a" and score == pytest.approx(10 ** -costs[0] / sum(10**-c for c in costs))
    assert model.predict("xyz") == ("a", 0.5)


def test_predicts_unseen_texts_and_odd_rows(spark):
    rng = random.Random(1)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(400)]
    rows = [(i, sentence(rng, lang), lang if i % 9 else None, "x") for i, lang in enumerate(langs)]
    odd = [(900, None, "xa", "x"), (901, " 12 %", "xb", "x"), (902, "", None, "x"), (None, rows[0][1], "xa", "x"), rows[5], rows[5], (903, "日本", None, "x"), (904, "ka" * 50000, None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string").repartition(3)
    got = language_id.identify(docs).collect()
    assert len(got) == len(rows) + len(odd)
    of = {r.doc_id: r for r in got}
    held = [i for i in range(400) if of[i].held_out]
    assert 60 < len(held) < 140 and sum(of[i].lang_pred == langs[i] for i in held) >= 0.98 * len(held)
    assert [(of[i].lang_pred, of[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert of[904].lang_pred == "xa" and of[903].lang_pred in SYLLABLES and all(0 <= r.score <= 1 for r in got)
    assert language_id.identify(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs.selectExpr("doc_id", "text", "cast(null as string) lang")).collect()} == {"und"}


def test_given_documents(spark):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(os.path.join(root, "sf0.01", "documents.parquet"))
    rows = language_id.identify(docs).where("held_out and lang_pred <> 'und'").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
