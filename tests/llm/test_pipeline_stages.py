"""Several pipeline stages in a row on rows that share ids, copies among them. The texts are made up for the tests."""

import random

import corpus_pipeline


def text_of(rng, words=60):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(words))


def test_unrelated_texts_of_one_id_stay_and_copies_go(spark):
    rng = random.Random(3)
    texts = [text_of(rng) for _ in range(8)]
    rows = [
        (5, texts[0], "a"), (5, texts[1], "b"), (5, texts[1], "b"),  # one id, two texts, one of them twice
        (6, texts[0], "a"), (7, texts[1], "c"),  # copies of both
        (8, texts[2], "a"), (9, texts[3], None), (None, texts[4], "a"), (9, texts[0], "a"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted(
        [("5", texts[0]), ("5", texts[1]), ("8", texts[2]), ("9", texts[3]), ("None", texts[4])]
    )
    after = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_repeated_lines(spark, docs, ""), "")
    assert {r.text for r in after.collect()} == set(texts[:5])


def test_tables_with_and_without_character_counts(spark):
    line = "a line that two documents share"
    rows = [(1, f"{line}\nfirst", 37), (2, f"{line}\nsecond", 38)]
    plain = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    counted = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert {tuple(r) for r in corpus_pipeline.drop_repeated_lines(spark, plain, "").collect()} == {(1, rows[0][1]), (2, "second")}
    assert {tuple(r) for r in corpus_pipeline.drop_repeated_lines(spark, counted, "").collect()} == {rows[0], (2, "second", 6)}
