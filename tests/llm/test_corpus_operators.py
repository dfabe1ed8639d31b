"""Corpus operators against brute-force versions, round trips and held-out pages.

The documents and pages are made up for the tests; personal data in them is invented.
"""

import base64
import gzip
import hashlib
import random
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens.llm import (
    html_text, licenses, line_dedup, mixing, outliers, pseudonyms, pu_quality, simhash, templates, warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, score string, id string"


def made_up_documents():
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    shared = [" ".join(rng.choices(words, k=12)) for _ in range(5)]
    rows = []
    for i in range(120):
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 30))).capitalize() + "." for _ in range(rng.randint(1, 9))]
        if i % 4 == 0:
            lines.insert(rng.randint(0, len(lines)), rng.choice(shared).upper() if i % 8 else "  " + rng.choice(shared) + "\t")
        rows.append((i, "\n".join(lines), rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), "x", "y"))
    rows += [(i, text, "en", "a", "x", "y") for i, text in enumerate([None, "", " \n ", "é", rows[3][1], rows[3][1] + " end", "word " * 30000], 200)]
    junk = "WORD!! " * 3
    rows += [(300 + i, " ".join(f"{rng.choice(words).upper()}###" for _ in range(90)) + junk, "en", "a", "x", "y") for i in range(4)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_quality_rules(docs, none, rows):
    got = by_id(outliers.quality_rules(docs), "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for doc, text, *_ in rows:
        words = (text or "").split()
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        assert got[doc][:5] == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed)
    assert not any(got[300 + i][5] for i in range(4))
    clean = [v for k, v in got.items() if k < 120 and not v[4]]
    assert sum(v[5] for v in clean) == len(clean)
    assert outliers.quality_rules(none).count() == 0


def test_quality_classifier_on_unseen_rows(spark, docs, none):
    many = spark.range(1200).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 5 == 0, F.repeat(F.concat(F.upper(F.sha2(F.col("id").cast("string"), 256)), F.lit("### ")), 9))
        .otherwise(F.repeat(F.concat(F.translate(F.sha2(F.col("id").cast("string"), 256), "0123456789", "ghij klmn "), F.lit(". ")), 9)).alias("text"),
    )
    labels = many.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    judged = pu_quality.classify(many, labels).where("held_out")
    right = judged.where((F.col("predicted") == 1) == (F.col("doc_id") % 5 != 0)).count()
    assert right >= 0.97 * judged.count() > 0
    no_labels = labels.limit(0)
    assert {r.score for r in pu_quality.classify(docs, no_labels).collect()} == {0.5}
    assert pu_quality.classify(none, no_labels).count() == 0


def test_line_dedup(docs, none, rows):
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    expected = {}
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc]
        expected[doc] = (len(lines), len(lines) - len(kept), text if len(kept) == len(lines) else "\n".join(kept))
    assert by_id(line_dedup.dedup_lines(docs), "n_lines", "n_dropped", "text") == expected
    assert sum(v[1] for v in expected.values()) > 10
    assert line_dedup.dedup_lines(none).count() == 0


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(3)
    high, low = rng.integers(0, 2**63, (2, 5000)).astype(np.uint64)
    high[:50] = high[0]  # keys that differ in one half only
    numbers = line_dedup.number_keys(line_dedup.build_levels(high, low), high, low)
    assert sorted(numbers) == list(range(5000))


def test_simhash_groups(docs, none, rows):
    prints = {doc: simhash.fingerprint(text, 3) for doc, text, *_ in rows}
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints):
            break
    got = by_id(simhash.near_duplicates(docs), "fingerprint", "component_id")
    assert got == {doc: (f"{prints[doc]:016x}", group[doc]) for doc in prints}
    assert got[200] == ("0" * 16, 200) and got[204][1] == 3
    assert simhash.near_duplicates(none).count() == 0


def test_simhash_links_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    chain = [(1 << i) - 1 for i in range(0, 40, 3)]
    prints = spark.createDataFrame([(p, i) for i, p in enumerate(chain)] + [(0x2AAAAAAAAAAAAAAA, 99)], "fp long, first long")
    linked = {tuple(r) for r in simhash.links(prints, 3).collect()}
    reach = {0}
    for _ in chain:
        reach |= {b for a, b in linked if a in reach} | {a for a, b in linked if b in reach}
    assert reach == set(range(len(chain)))


def test_archives_survive_records_inside_payloads(spark, tmp_path):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc"
    pages = [
        (1, "x\r\n\r\n" + inner + "\r\n\r\nWARC/1.1\r\nContent-Length: 100000\r\n\r\nzz"), (2, None), (3, ""), (4, "é\r\n"),
        (5, "é\r\n"), (6, inner), (7, "a\r\n\r\n\r\n\r\nWARC/1."),
    ]
    frame = spark.createDataFrame([(i, "u v", p, "z") for i, p in pages], "id long, url string, payload string, first string")
    warc.write_archives(frame.coalesce(1), str(tmp_path / "w"), records_per_file=5)
    first, expected = {}, set()
    for i, payload in pages:
        raw = (payload or "").encode()
        owner = first.setdefault(raw, i)
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        expected.add((str(i), len(raw), digest, "response" if owner == i else "revisit", None if owner == i else str(owner)))
    got = warc.read_archives(spark, str(tmp_path / "w"))
    assert {tuple(r) for r in got.select("record_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()} == expected
    warc.write_archives(frame.limit(0), str(tmp_path / "empty"))
    assert warc.read_archives(spark, str(tmp_path / "empty")).count() == 0


def made_up_archive(padding):
    """Two records, the first with ``padding`` bytes and a line break as its block."""
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{}>\r\nWARC-Target-URI: http://a/WARC/1.1\r\nContent-Length: {}\r\n\r\n"
    first = head.format(1, padding + 2) + "x" * padding + "\r\n" + "\r\n\r\n"
    return (first + head.format(2, 0) + "\r\n\r\n").encode(), len(first)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_archives_with_a_record_start_at_any_place_of_a_read_buffer(spark, tmp_path, pack):
    _, length = made_up_archive(60000)
    for shift in range(-12, 13):
        archive, start = made_up_archive(60000 + 65536 - length + shift)
        assert start == 65536 + shift
        (tmp_path / f"{shift}.warc{'' if pack is bytes else '.gz'}").write_bytes(pack(archive))
    found = warc.read_archives(spark, str(tmp_path)).groupBy("record_id").count().collect()
    assert {r["record_id"]: r["count"] for r in found} == {"1": 25, "2": 25}


def test_damaged_archive_raises_an_error(spark, tmp_path):
    archive, _ = made_up_archive(100)
    (tmp_path / "short.warc").write_bytes(archive[:-10])
    with pytest.raises(ValueError, match="damaged"):
        warc.read_archives(spark, str(tmp_path))


def test_benchmark_questions(spark):
    question = "If Tom has 3.5 apples and Ann has 12 km to walk, how far will Tom walk home with 3.5 apples after the long day?"
    renamed = question.replace("Tom", "Bob").replace("Ann", "Eve").replace("3.5", "7").replace("12 km", "9 miles")
    texts = [f"So it goes. {question} Yes.", f"So. {renamed} No.", renamed.replace("will Bob", "will Zed"), None, "", "1 2 3 4 5 6 7 8 9 10 11 12"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item long")
    items = spark.createDataFrame([(1, question), (2, None), (3, "short one"), (4, texts[5])], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in templates.find_questions(docs, items).collect()} == {(0, 1), (1, 1)}
    assert templates.find_questions(docs.limit(0), items).count() == 0


def test_benchmark_questions_in_other_case_and_wrapping(spark):
    question = (
        "On Monday Peter gave Anna two pears, then Maria and Peter sold Oscar the rest, while Clara told Bruno that Anna "
        "had lost every pear; how many pears did Peter keep?"
    )
    texts = [question, question.lower(), question.upper(), textwrap.fill(question, 20), question.replace(" ", "\n"), "Nothing of " + question[:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, question.lower())], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.found == r.windows for r in templates.find_questions(docs, items).collect()}
    assert found == {(doc, item): True for doc in range(5) for item in (1, 2)}


def test_pseudonyms_round_trip(spark):
    texts = [
        "call +1 (873) 555-4781, 873-555-4781, from 47.214.15.140 not 999.1.1.1, write to bosbt.42@mail8.example.com!",
        "4111 1111 1111 1111 and 4111111111111111 not 4111111111111112 on 2024-02-29, 2024-02-30, 29.02.2024 and 02/29/2024. Version 2.0.",
        None, "", 'password=b7db7aa4a5fcc78305 a@b.co', "47.214.15.140",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = pseudonyms.pseudonymise(docs, "k")
    got = by_id(hidden, "text", "n_replaced")
    assert [got[i][1] for i in range(6)] == [4, 5, 0, 0, 2, 1]
    assert got[5][0] in got[0][0] and "999.1.1.1" in got[0][0] and "2024-02-30" in got[1][0] and "4111111111111112" in got[1][0]
    assert got[1][0].split(" and ")[0].replace(" ", "") in got[1][0]
    assert by_id(pseudonyms.pseudonymise(hidden, "k", undo=True), "text") == dict(enumerate(texts))


def test_pseudonyms_of_values_beside_other_digits(spark):
    # made-up numbers
    card, phones, date = "4111 1111 1111 1111", ["415-555-2671", "212-555-2671", "415-555-2672"], "2024-01-05"
    lines = {
        f"{phones[0]} {date}": [phones[0], date], f"{card} 123": [card], f"{card} 12/27": [card], f"order 12 {card}": [card],
        f"{phones[1]} {phones[2]}": phones[1:], f"2024 {card}": [card], f"{card} {date}": [card, date], f"{card} {card}": [card],
        f"{card} 12ab": [card], "3782 822463 10005 1234": ["3782 822463 10005"], "3056 930902 5904": ["3056 930902 5904"],
        "41111111 11111111": ["41111111 11111111"],
    }
    values = sorted({v for found in lines.values() for v in found})
    docs = spark.createDataFrame(list(enumerate([*lines, *values])), "doc_id long, text string")
    hidden = by_id(pseudonyms.pseudonymise(docs, "k"), "text")
    alone = {v: hidden[len(lines) + i] for i, v in enumerate(values)}
    assert all(v != new for v, new in alone.items())
    for i, (line, found) in enumerate(lines.items()):
        for value in found:
            line = line.replace(value, alone[value])
        assert hidden[i] == line


def test_mix_meets_targets(docs, none, rows):
    mix = mixing.mix_sources(docs)
    got = by_id(mix, "size", "source_size", "target", "taken")
    assert got == by_id(mixing.mix_sources(docs), "size", "source_size", "target", "taken")
    sizes = Counter()
    for doc, text, _, source, *_ in rows:
        sizes[source] += len((text or "").split())
    # weights 5, 2 and 1 for a, b and none; a source stops at twice its size and the rest is shared anew
    weights, targets, left = {"a": 5, "b": 2, None: 1}, {}, 1.5 * sum(sizes.values())
    while True:
        level = left / sum(w for s, w in weights.items() if s not in targets)
        over = [s for s, w in weights.items() if s not in targets and level * w > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
    for source, weight in weights.items():
        target = targets.get(source, level * weight)
        own = [got[doc] for doc, _, _, s, *_ in rows if s == source]
        assert all(v[1] == sizes[source] and abs(v[2] - target) < 1e-6 and v[3] <= 2 * v[0] for v in own)
        assert abs(sum(v[3] for v in own) - target) <= max(v[0] for v in own) / 2 + 1
    assert mixing.repeat_documents(docs, mix).count() == mix.agg(F.sum("repeats")).first()[0]
    assert mixing.mix_sources(none).count() == 0


def test_license_scan(spark, none):
    texts = [
        "SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0\nx",
        "SPDX-License-Identifier: (MIT OR", "a CC BY-NC 4.0 cc by cc by MIT license", None, "", "MIT License MIT License", "transmit license",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(licenses.scan_licenses(docs), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert got[0][5] == "apache-2.0,gpl-2.0-only with classpath-exception-2.0,mit"
    assert got[1][5] == "mit"
    assert got[2] == (12, 4, 1, 10, "cc-by,mit", "cc-by,cc-by-nc,mit")
    assert got[3] == got[4] == (0, 0, None, None, "", "")
    assert got[5][:4] == (4, 2, 0, 2) and got[6][1] == 0
    assert licenses.scan_licenses(none).count() == 0


def test_main_text(spark):
    model = html_text.default_model()
    rng, right, total = random.Random(99), 0, 0
    for _ in range(200):
        html, article = html_text.labelled_page(rng)
        blocks = html_text.leaf_blocks(html)
        labels = model.decode([numbers for _, numbers in blocks])
        right += sum((text in article) == label for (text, _), label in zip(blocks, labels))
        total += len(labels)
    assert right >= 0.98 * total
    page = (
        "<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<p><b>Three</b> four.</p><script>x</script></article>"
        "<div class=comments><p>Nice one, thanks for this.</p></div><footer>&copy; site</footer>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages).collect()}
    assert got == {1: ("A & B\n\nOne two\n\nThree four.", 27), 2: ("", 0), 3: ("", 0)}
