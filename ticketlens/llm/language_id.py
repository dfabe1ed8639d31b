"""Language identification by words first, character n-grams for unseen words.

Every language has relative frequencies of its words and of its character n-grams. A known
word costs its negative log frequency in each language, ``PENALTY`` where a language lacks
it. A word that no language knows falls back to its n-grams of ``LONGEST`` characters, and as
long as none of them is known either, to n-grams one character shorter; the known ones share
its cost evenly. The language with the lowest mean cost a word wins.

Training takes at most ``SAMPLE`` texts of each language, the first by a hash of their ids,
and keeps the ``ENTRIES`` most frequent words and n-grams of each length a language. The
model therefore grows with the number of languages only. Prediction reads whole texts.

Words are runs of letters, lower-cased. A null text or one without a letter is ``und`` with
score 0, and so is every text if no training text has a language. Languages that cost the
same are told apart by their names, the first wins. Repeated rows and rows without id are
predicted like others; an empty table gives an empty result. Columns other than id, text and
language are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 5_000
ENTRIES = 10_000
LONGEST = 5
PENALTY = 7.0
#: Most words whose entries a task remembers.
SEEN = 100_000
UNKNOWN = "und"
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def count_words(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").lower()))


@dataclass
class Model:
    """Costs of words (size 0) and n-grams (by size), a row per entry and a column per language."""

    languages: list[str]
    rows: list[dict[str, int]]
    costs: np.ndarray
    seen: dict[str, list[int]] = field(default_factory=dict)

    def entries_of(self, word: str) -> list[int]:
        """The rows that share a word's cost: its own, or those of its longest known n-grams."""
        if word in self.rows[0]:
            return [self.rows[0][word]]
        padded = f" {word} "
        for size in range(LONGEST, 0, -1):
            row_of = self.rows[size].get
            found = [row_of(padded[i : i + size]) for i in range(len(padded) - size + 1)]
            if known := [row for row in found if row is not None]:
                return known
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the likelihood of an average word."""
        counts = count_words(text)
        if not counts or not self.languages:
            return UNKNOWN, 0.0
        rows, shares, unknown, seen = [], [], 0, self.seen
        for word, n in counts.items():
            found = seen.get(word)
            if found is None:
                if len(seen) >= SEEN:
                    seen.clear()
                found = seen[word] = self.entries_of(word)
            if found:
                rows += found
                shares += [n / len(found)] * len(found)
            else:
                unknown += n
        total = np.array(shares) @ self.costs[np.array(rows, np.int64)] + unknown * PENALTY
        mean = total / counts.total()
        best = int(np.argmin(np.round(mean, 9)))
        return self.languages[best], float(1 / (10.0 ** (mean[best] - mean)).sum())


def count_entries(texts: DataFrame) -> DataFrame:
    """``(lang, size, entry, n)`` of ``texts(lang, text)``: words as size 0, n-grams by their size."""

    def words_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                counts = Counter()
                for text in rows["text"]:
                    counts.update(count_words(text))
                if counts:
                    yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})

    words = texts.mapInPandas(words_of, "lang string, word string, n long")
    words = words.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    padded = F.concat(F.lit(" "), "word", F.lit(" "))

    def grams(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1)))
        cut = F.transform(starts, lambda i: F.struct(F.lit(size).alias("size"), padded.substr(i, F.lit(size)).alias("entry")))
        return F.filter(cut, lambda g: F.length(g["entry"]) == size)

    entries = F.concat(F.array(F.struct(F.lit(0).alias("size"), F.col("word").alias("entry"))), *[grams(n) for n in range(1, LONGEST + 1)])
    return words.select("lang", F.explode(entries).alias("e"), "n").groupBy("lang", "e.size", "e.entry").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, id_column: str = "doc_id", sample: int = SAMPLE, entries: int = ENTRIES) -> Model:
    """The model of ``docs(id, text, lang)``; texts without language are left out."""
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    labelled = docs.select(F.col(id_column).alias("id"), "lang").where("lang is not null and id is not null").distinct()
    chosen = labelled.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= sample).select("id", "lang")
    texts = docs.select(F.col(id_column).alias("id"), "lang", "text").join(F.broadcast(chosen), ["id", "lang"]).select("lang", "text")
    by_count = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "entry")
    kept = count_entries(texts).withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= entries)
    return build(kept.select("lang", "size", "entry", "n").toPandas())


def build(counts: pd.DataFrame) -> Model:
    """The model from counts as ``count_entries`` gives them."""
    languages = sorted(set(counts["lang"]))
    counts = counts.assign(share=counts["n"] / counts.groupby(["lang", "size"])["n"].transform("sum"))
    number = counts.groupby(["size", "entry"], sort=False).ngroup()
    keys = counts[["size", "entry"]].drop_duplicates()
    costs = np.full((len(keys), len(languages)), PENALTY)
    costs[number, np.searchsorted(languages, counts["lang"])] = np.minimum(-np.log10(counts["share"]), PENALTY)
    rows: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
    for row, (size, entry) in enumerate(keys.itertuples(index=False)):
        rows[size][entry] = row
    return Model(languages, rows, costs)


def predictor(spark, model: Model):
    """A column function from texts to ``struct<lang, score>``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return of


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the ids, whose languages training never sees."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def identify(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per row of ``docs(id, text, lang)``: ``held_out``, ``lang_pred`` and ``score`` (0 to 1), learned from
    the languages of the rows that are not held out."""
    predicted = predictor(docs.sparkSession, learn(docs.where(~held_out(id_column)), id_column))
    found = docs.select(id_column, held_out(id_column).alias("held_out"), predicted(F.col("text")).alias("found"))
    return found.select(id_column, "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
