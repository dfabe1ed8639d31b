"""Corpus operators and pipeline stages over odd rows: nulls, repeats, clashing columns, long and broken texts.

All texts are made up for the tests.
"""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ticketlens.llm import html_text, licenses, line_dedup, mixing, outliers, pseudonyms, pu_quality, simhash, templates, warc

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "score string, predicted string, size string, id string, key string, copy string, n_dropped string, component_id string"
)
QUESTION = "Which of these seven rivers flows past the old mill before it reaches the northern sea"
SHARED = "this line stands in many documents"


def row(doc, text, source="a"):
    return (doc, text, "en", source, len(text or ""), *"zzzzzzzz")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8))) for _ in range(60))
    texts = [prose() for _ in range(8)]
    return [
        *[row(i, text) for i, text in enumerate(texts[:5])],
        row(5, texts[0]),  # a copy under another id
        row(6, texts[6]), row(6, texts[6]),  # a repeated row
        row(7, SHARED + "\nfirst"), row(8, "second\n" + SHARED), row(8, "other text\nof the same id"),
        row(None, texts[7]), row(None, SHARED + "\nwithout an id"), row(None, None),
        row(10, None, None), row(11, ""), (12, *[None] * 12), row(13, texts[5] + " " + QUESTION),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, QUESTION), (None, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(5)] + [(None, 1, 0), (6, None, None), (6, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def listed(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_every_row_gets_a_result(docs, rows, folder, spark):
    ids = Counter((r[0],) for r in rows)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for judged in (
        outliers.quality_rules(docs), pu_quality.classify(docs, labels), line_dedup.dedup_lines(docs), simhash.near_duplicates(docs),
        mixing.mix_sources(docs), licenses.scan_licenses(docs), pseudonyms.pseudonymise(docs, "k"),
    ):
        assert listed(judged, "doc_id") == ids


def test_rows_of_one_id_keep_their_own_lines(docs):
    got = listed(line_dedup.dedup_lines(docs).where("doc_id in (7, 8) or doc_id is null"), "doc_id", "text", "n_dropped")
    assert got[(7, SHARED + "\nfirst", 0)] == got[(8, "second", 1)] == got[(8, "other text\nof the same id", 0)] == 1
    assert got[(None, SHARED + "\nwithout an id", 0)] == got[(None, None, 0)] == 1


def test_repeated_rows_lose_lines_alike(spark):
    docs = spark.createDataFrame([(1, SHARED), (2, SHARED + "\nx"), (2, SHARED + "\nx")], "doc_id long, text string")
    assert listed(line_dedup.dedup_lines(docs), "doc_id", "text", "n_dropped") == {(1, SHARED, 0): 1, (2, "x", 1): 2}


def test_groups_of_rows_without_an_id(docs):
    got = listed(simhash.near_duplicates(docs), "doc_id", "component_id")
    assert got[(5, 0)] == got[(12, 10)] == got[(11, 10)] == got[(None, 10)] == 1
    assert got[(6, 6)] == got[(None, None)] == 2


def test_archives_of_odd_pages(spark, tmp_path):
    pages = [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (None, "a"), (None, None), (3, "b")]
    warc.write_archives(spark.createDataFrame([(i, None, p) for i, p in pages], "id long, url string, payload string"), str(tmp_path / "w"))
    got = listed(warc.read_archives(spark, str(tmp_path / "w")), "record_id", "payload_bytes", "record_type", "refers_to")
    assert got == {
        ("1", 1, "response", None): 1, ("2", 1, "revisit", "1"): 2, ("2", 1, "response", None): 1,
        (None, 1, "response", None): 1, (None, 0, "response", None): 1, ("3", 1, "revisit", "2"): 1,
    }


def test_mix_repeats_rows_as_counted(docs):
    mix = mixing.mix_sources(docs)
    repeated = mixing.repeat_documents(docs, mix)
    assert repeated.agg(F.sum(mixing.text_size(F.col("text")))).first()[0] == mix.agg(F.sum("taken")).first()[0]


def test_long_runs_in_texts(spark):
    runs = ["1," * 60000, "a@b" + ".c" * 60000, "- " * 60000, ".!" * 60000, "1.2 km " * 20000, "x" * 500000, "A b " * 60000, "4" * 90000]
    docs = spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string")
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert templates.find_questions(docs, items).count() == 0
    hidden = pseudonyms.pseudonymise(docs, "k")
    assert listed(pseudonyms.pseudonymise(hidden, "k", undo=True), "doc_id", "text") == Counter(enumerate(runs))


@pytest.mark.parametrize(
    "broken, texts",
    [
        ("<![%x]>b", ["a", "b", "c"]), ("<![ x", ["a", "c"]), ("<![if IE]>b<![endif]>", ["a", "b", "c"]), ("<!-- b", ["a"]),
        ("<!-->b", ["a", "b", "c"]), ("2 < 3", ["a", "2 < 3", "c"]), ("</div></p>b", ["a", "b", "c"]), ("&#xD800;", ["a", "�", "c"]),
    ],
)
def test_broken_markup(broken, texts):
    assert [text for text, _ in html_text.leaf_blocks(f"<p>a</p>{broken}<p>c</p><a href='")] == texts


def test_stages_keep_columns_and_clean_rows(spark, docs, rows, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns if stage is not corpus_pipeline.mix else set(kept.columns) == set(docs.columns), name
        assert kept.where("score != 'z' or predicted != 'z' or n_dropped != 'z' or component_id != 'z'").count() == 0, name
    ids = lambda stage: {r[0]: n for r, n in listed(stage(spark, docs, folder), "doc_id").items()}
    everything = {r[0]: n for r, n in Counter((r[0],) for r in rows).items()}
    assert ids(corpus_pipeline.drop_leaks) == {doc: n for doc, n in everything.items() if doc != 13}
    assert ids(corpus_pipeline.drop_near_copies) == {
        doc: {None: 3, 8: 2}.get(doc, 1) for doc in everything if doc not in (5, 11, 12)  # both texts of id 8 are unique
    }
    assert ids(corpus_pipeline.drop_repeated_lines) == {doc: n for doc, n in everything.items() if doc != 5}
