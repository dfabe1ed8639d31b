"""Finds benchmark questions in documents, also with numbers, names or units exchanged.

Texts become tokens in which numbers, capitalised names inside a sentence and units
after a number are typed slots. Windows of ``WINDOW`` tokens are hashed with slots
reduced to their type, so a question and its re-parameterised copy share their
windows, and one hash join finds them. For questions with slots, the values are then
compared at the place of the match: one value of the question must stand for one value in the
document throughout, or the place does not count. A document holds a question when
``LEAST_SHARE`` of the question's windows are found at places that pass.

Which words are names depends on their case, so windows are also compared by their plain lower-cased
words. That finds exact wording in any case and with any line breaks. By exact wording, ``LEAST_TOGETHER``
windows in a row are enough however long the question is, and questions shorter than a window
match as a whole, from ``SHORTEST`` words on.

By slot types only windows with enough plain words count, and by exact wording those with any word, so
lists of numbers match nothing. Null and empty texts match nothing. A document may hold several questions; repeated rows
count once, and rows that share an id are searched one by one. Rows without an id cannot
be named in the result and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.common import let, written

WINDOW = 8
LEAST_SHARE = 0.5
#: Exact windows in a row that show a copy by themselves: 20 words.
LEAST_TOGETHER = 13
SHORTEST = 3
#: Plain words that differ, at least, in a window that counts.
LEAST_WORDS = 4

UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml l s sec min h hr hours minutes seconds days weeks months years "
    "meters metres kilometers kilometres miles feet inches grams kilograms pounds liters litres gallons "
    "dollars cents euros usd eur gbp percent degrees mph kmh kw w v a hz mb gb tb"
).split()

# A slot's type leads its value, so that both stay in one token.
_NUMBER, _NAME, _UNIT = "\x01", "\x02", "\x03"


def tokens(text: Column) -> Column:
    """Lower-case words and typed slots of a text."""
    # possessive groups, because Java's matcher goes one call deeper for each repeat of others
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x00-\x08\s\x85\p{Z}]++", " ")
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;:] )(\p{Lu}\p{Ll}+)", f"{_NAME}$1")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}])(\p{N}++(?:[.,]\p{N}++)*+)", f"{_NUMBER}$1 ")
    text = F.regexp_replace(text, rf"({_NUMBER}[\p{{N}}.,]+) +{_NAME}?(?i)({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"$1 {_UNIT}$2")
    plain = F.filter(
        F.split(F.lower(text), rf"(?:[^\p{{L}}\p{{M}}\p{{N}}{_NUMBER}{_NAME}{_UNIT}.,]|[.,](?!\p{{N}}))++"), lambda t: t != ""
    )
    return plain


def _is_slot(token: Column) -> Column:
    return token < "\x04"


def _types(found: Column) -> Column:
    """A token array with slots reduced to their type."""
    return F.transform(found, lambda t: F.when(_is_slot(t), F.substring(t, 1, 1)).otherwise(t))


def plain_words(found: Column) -> Column:
    """A token array with slots as plain words."""
    return F.transform(found, lambda t: F.translate(t, _NUMBER + _NAME + _UNIT, ""))


def window_hashes(found: Column, size: int = WINDOW) -> Column:
    """Hashes of all windows of ``size`` tokens."""

    def hashed(t: Column) -> Column:
        starts = F.slice(t, 1, F.greatest(F.size(t) - (size - 1), F.lit(0)))
        return F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get(t, i + k) for k in range(1, size)]))

    return let(found, hashed)


def _all_hashes(found: Column, short: list[int]) -> Column:
    """Per place of a token array the hashes of its windows: by slot types, by plain words, and of the ``short`` sizes."""

    def both(types: Column, plain: Column) -> Column:
        return F.zip_with(window_hashes(types), window_hashes(plain), lambda a, b: F.array_distinct(F.array(a, b)))

    def with_short(t: Column) -> Column:
        if not short:
            return both(_types(t), plain_words(t))

        def joined(plain: Column) -> Column:
            hashes = both(_types(t), plain)
            for size in short:
                hashes = F.zip_with(hashes, window_hashes(plain, size), lambda a, b: F.concat(F.coalesce(a, F.array().cast("array<long>")), F.array(b)))
            return F.transform(hashes, F.array_compact)

        return let(plain_words(t), joined)

    return let(found, with_short)


def _question_windows(questions: DataFrame) -> DataFrame:
    """Rows per window that counts, by slot types and ``exact``: hash, place and the number of its question's windows."""
    window = F.slice("tokens", F.col("place") + 1, WINDOW)
    words = F.filter(window, lambda t: ~_is_slot(t))
    worded = F.exists(window, lambda t: t.rlike(r"\p{L}"))

    def placed(hashes: Column, exact: bool) -> DataFrame:
        return questions.select("item", "tokens", F.posexplode(hashes).alias("place", "hash"), F.lit(exact).alias("exact"))

    by_type = placed(window_hashes(_types(F.col("tokens"))), False).where(F.size(F.array_distinct(words)) >= LEAST_WORDS)
    whole = questions.where(F.size("tokens").between(SHORTEST, WINDOW - 1)).select(
        "item", "tokens", F.lit(0).alias("place"), _whole_hash(plain_words(F.col("tokens"))).alias("hash"), F.lit(True).alias("exact")
    )
    by_words = placed(window_hashes(plain_words(F.col("tokens"))), True).unionByName(whole).where(worded)
    counted = by_type.unionByName(by_words).drop("tokens")
    totals = counted.groupBy("item", "exact").agg(F.count(F.lit(1)).alias("windows"))
    return counted.join(totals, ["item", "exact"])


def _whole_hash(words: Column) -> Column:
    """The hash of a short array as one window of its size."""
    size = F.size(words)
    hashes = [F.when(size == n, F.get(window_hashes(words, n), F.lit(0))) for n in range(SHORTEST, WINDOW)]
    return F.coalesce(*hashes)


def _same_throughout(question: Column, document: Column, shift: Column) -> Column:
    """Whether each slot value of the question stands for one value of the document."""
    pairs = F.filter(
        F.transform(question, lambda t, i: F.struct(t.alias("q"), F.get(document, i + shift).alias("d"))),
        lambda p: _is_slot(p["q"]) & p["d"].isNotNull() & _is_slot(p["d"]),
    )
    return let(F.array_distinct(pairs), lambda p: F.size(p) == F.size(F.array_distinct(F.transform(p, lambda x: x["q"]))))


def find_questions(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id"
) -> DataFrame:
    """``(id, item, found, windows)`` for every benchmark item that a document of ``docs(id, text)`` holds."""
    # rows that share an id are told apart by their text
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.xxhash64("text").alias("row"), "text")
    questions = written(
        benchmark.where(F.col(item_column).isNotNull()).select(F.col(item_column).alias("item"), tokens(F.col("text")).alias("tokens")).distinct(), "questions"
    )
    windows = written(_question_windows(questions), "question-windows")
    sizes = questions.where(F.size("tokens").between(SHORTEST, WINDOW - 1)).select(F.size("tokens")).distinct()
    short = sorted(row[0] for row in sizes.collect())  # at most WINDOW - SHORTEST numbers
    places = texts.select("id", "row", F.posexplode(_all_hashes(tokens(F.col("text")), short)).alias("at", "hashes"))
    hashes = places.select("id", "row", "at", F.explode("hashes").alias("hash"))
    key = ["id", "row", "item", "exact", "shift"]
    matches = written(
        hashes.join(windows, "hash").select("id", "row", "item", "windows", "exact", "place", (F.col("at") - F.col("place")).alias("shift")).distinct(),
        "question-matches",
    )
    with_slots = questions.where(F.exists("tokens", _is_slot)).withColumnRenamed("tokens", "question")
    in_doubt = matches.where("not exact").select(*key).distinct().join(with_slots, "item")
    # each text in doubt is cut into tokens once, however many places it has
    doubtful = texts.join(in_doubt.select("id", "row"), ["id", "row"], "left_semi").select("id", "row", tokens(F.col("text")).alias("tokens"))
    mixed_up = doubtful.join(in_doubt, ["id", "row"]).where(~_same_throughout(F.col("question"), F.col("tokens"), F.col("shift"))).select(*key)
    in_place = matches.join(mixed_up, key, "left_anti").withColumn("together", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    copied = F.col("exact") & (F.col("together") >= LEAST_TOGETHER)
    return (
        in_place.groupBy("id", "row", "item", "exact")
        .agg(F.count_distinct("place").alias("found"), F.max("windows").alias("windows"), F.max("together").alias("together"))
        .where((F.col("found") >= LEAST_SHARE * F.col("windows")) | copied)
        .groupBy("id", "item")
        .agg(F.max_by(F.struct("found", "windows"), F.col("found") / F.col("windows")).alias("best"))
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.found", "best.windows")
    )
