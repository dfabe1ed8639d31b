"""Benchmark questions of all lengths in documents, against a plain search. The texts are made up for the tests."""

import random
import re

from ticketlens.llm import templates

WORDS = [a + b for a in ("ka", "to", "mi", "re", "su", "lo", "pe", "na") for b in ("n", "st", "rra", "ld", "vi", "x")]


def plain_search(text, question):
    """Whether a text holds half of a question's windows, 20 of its words in a row, or a short question whole."""
    text, question = (re.findall(r"\w+", t.lower()) for t in (text, question))
    size = min(len(question), templates.WINDOW)
    if size < templates.SHORTEST:
        return False
    cut = lambda words, n: [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    held = set(cut(text, size))
    found = sum(w in held for w in cut(question, size))
    return found >= 0.5 * (len(question) - size + 1) or bool(set(cut(text, 20)) & set(cut(question, 20)))


def test_equals_plain_search(spark):
    rng = random.Random(8)
    questions = [" ".join(rng.choices(WORDS, k=n)) for n in (1, 2, 3, 4, 5, 6, 7, 7, 8, 9, 12, 30, 60, 90)]
    texts = []
    for i in range(200):
        words = rng.choices(WORDS, k=rng.randint(0, 60))
        question = rng.choice(questions).split()
        start = rng.randint(0, len(question) - 1)
        part = question[start : start + rng.randint(1, len(question))]
        at = rng.randint(0, len(words))
        texts.append(rng.choice([" ", "\n", ", "]).join(words[:at] + (part if i % 3 else question) + words[at:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    got = [(r.doc_id, r.item_id) for r in templates.find_questions(docs, items).collect()]
    want = {(d, q) for d, text in enumerate(texts) for q, question in enumerate(questions) if plain_search(text, question)}
    assert set(got) == want and len(got) == len(want)
    assert {q for _, q in want} == set(range(2, len(questions)))


def test_rows_that_share_an_id_are_searched_one_by_one(spark):
    question = "Now Peter has 3 apples and then Peter gets 5 apples, so how many apples can Peter keep for himself?"
    changed = question.replace("3", "14").replace("5", "9").replace("Peter", "Oscar")
    mixed = "Now Oscar has 14 apples and then Clara gets 9 apples, so how many apples can Bruno keep for himself?"
    short = "What is the capital city of France?"
    rows = [(1, "So " + changed), (1, mixed), (2, mixed), (3, "Tell me: what is the capital\ncity of FRANCE"), (4, "the capital city of France")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, short)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in templates.find_questions(docs, items).collect()} == {(1, 1), (3, 2)}
