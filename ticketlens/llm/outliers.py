"""Quality rules with a robust outlier test per language and source.

Each text is reduced to counts (words, symbols, repeated lines, repeated
phrases). Fixed rules reject texts that are too short or mostly repetition; the
rest become vectors of transformed shares, and for every (language, source) a
minimum-covariance-determinant estimate describes the bulk of its texts. A text
whose Mahalanobis distance from that bulk is beyond the cut-off is rejected.

The estimate starts from two places, the medians with median deviations and the
plain moments, and repeats concentration steps: measure distances, keep the
closest ``SUPPORT`` share, take its mean and covariance. Per group the start that
ends with the smaller determinant wins. Only grouped aggregates and joins with
one row per group run, so a group may hold any share of the corpus.

Null and empty texts have zero words and fail the fixed rules. Null languages or
sources form groups of their own. A group of one text, or of equal texts, keeps
what the fixed rules keep, because the spread never falls under ``LEAST_SPREAD``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.common import NOT_SPACE_CLASS, let, words, written

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Share of a group's texts that the estimate is built on.
SUPPORT = 0.5
STEPS = 4
#: Smallest standard deviation of a transformed statistic that counts as spread.
LEAST_SPREAD = 0.1
#: Chance that a text of a normal bulk lies beyond the cut-off.
TAIL = 1e-7


def _repeated_words(tokens: Column) -> Column:
    """Words lying in a three-word window that occurs twice or more."""
    windows = F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(tokens, i + 1), F.get(tokens, i + 2)),
    )

    def starts(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"]) | (w["h"] == F.get(ordered, i + 1)["h"]),
        )
        return F.sort_array(F.transform(twice, lambda w: w["p"]))

    def covered(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p")))
        return F.aggregate(
            let(F.sort_array(placed), starts),
            F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end")),
            lambda s, p: F.struct((s["covered"] + p + 3 - F.greatest(s["end"], p)).alias("covered"), (p + 3).alias("end")),
            lambda s: s["covered"],
        )

    # most texts repeat no window, which a set of the hashes shows without sorting
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_statistics(text: Column) -> Column:
    """Counts of one text as a struct of longs."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE_CLASS))

    def counts(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        )

    return let(words(text), counts)


def _vector() -> list[Column]:
    """Transformed statistics: shares by the arcsine of their root, which evens out their variance."""
    n = F.greatest(F.col("n_words"), F.lit(1))

    def share(part: Column) -> Column:
        return F.asin(F.sqrt(F.least(part, F.lit(1.0))))

    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
        share(F.col("n_symbols") / n),
        share(F.col("n_repeat_words") / n),
        share(F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))),
    ]


def _chi2_below(x: float, k: int) -> float:
    """Chance that a chi-squared value with ``k`` degrees of freedom is under ``x``."""
    term = total = 1.0 / math.gamma(k / 2 + 1)
    for i in range(1, 1000):
        term *= (x / 2) / (k / 2 + i)
        total += term
    return total * (x / 2) ** (k / 2) * math.exp(-x / 2)


def _chi2_point(chance: float, k: int) -> float:
    low, high = 0.0, 200.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_below(middle, k) < chance else (low, middle)
    return high


def _with_whitening(moments: DataFrame, p: int, scale: float) -> DataFrame:
    """Adds the inverse Cholesky factor ``w_i_j`` and the log determinant to rows of ``c_i_j``."""
    df = moments
    for i in range(p):
        for j in range(i + 1):
            value = F.col(f"c_{i}_{j}") * scale + (LEAST_SPREAD**2 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            df = df.withColumn(f"l_{i}_{j}", F.sqrt(value) if i == j else value / F.col(f"l_{j}_{j}"))
    for i in range(p):
        for j in range(i + 1):
            value = F.lit(1.0) if i == j else -sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            df = df.withColumn(f"w_{i}_{j}", value / F.col(f"l_{i}_{i}"))
    return df.withColumn("log_det", sum((F.log(f"l_{i}_{i}") for i in range(p)), F.lit(0.0))).select(
        "group", "start", "log_det", *[f"m_{i}" for i in range(p)], *[f"w_{i}_{j}" for i in range(p) for j in range(i + 1)]
    )


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance of ``v_i`` from the joined estimate."""
    total = F.lit(0.0)
    for i in range(p):
        z = sum((F.col(f"w_{i}_{j}") * (F.col(f"v_{j}") - F.col(f"m_{j}")) for j in range(i + 1)), F.lit(0.0))
        total = total + z * z
    return total


def _moments(rows: DataFrame, p: int) -> DataFrame:
    return rows.groupBy("group", "start").agg(
        *[F.avg(f"v_{i}").alias(f"m_{i}") for i in range(p)],
        *[F.covar_pop(f"v_{i}", f"v_{j}").alias(f"c_{i}_{j}") for i in range(p) for j in range(i + 1)],
    )


def robust_estimates(vectors: DataFrame, p: int) -> DataFrame:
    """One row per group: centre ``m_i`` and whitening matrix ``w_i_j`` of its bulk.

    ``vectors`` has ``group`` and ``v_0`` to ``v_{p-1}``, free of nulls.
    """
    consistency = SUPPORT / _chi2_below(_chi2_point(SUPPORT, p), p + 2)
    middle = vectors.groupBy("group").agg(*[F.percentile_approx(f"v_{i}", 0.5, 10000).alias(f"m_{i}") for i in range(p)])
    spread = (
        vectors.join(middle, "group")
        .groupBy("group")
        .agg(
            *[F.first(f"m_{i}").alias(f"m_{i}") for i in range(p)],
            *[
                F.pow(1.4826 * F.percentile_approx(F.abs(F.col(f"v_{i}") - F.col(f"m_{i}")), 0.5, 10000), 2).alias(f"c_{i}_{i}")
                for i in range(p)
            ],
        )
        .withColumn("start", F.lit("medians"))
        .withColumns({f"c_{i}_{j}": F.lit(0.0) for i in range(p) for j in range(i)})
    )
    plain = _moments(vectors.withColumn("start", F.lit("moments")), p)
    state = written(_with_whitening(spread.unionByName(plain), p, 1.0), "estimates")
    for _ in range(STEPS):
        near = vectors.join(state, "group").withColumn("d2", _distance(p))
        radius = written(near.groupBy("group", "start").agg(F.percentile_approx("d2", SUPPORT, 10000).alias("radius")), "radii")
        inner = near.join(radius, ["group", "start"]).where(F.col("d2") <= F.col("radius"))
        state = written(_with_whitening(_moments(inner, p), p, consistency), "estimates")
    best = state.groupBy("group").agg(F.min_by(F.struct(*[c for c in state.columns if c != "group"]), F.struct("log_det", "start")).alias("e"))
    return best.select("group", "e.*").drop("start", "log_det")


def quality_rules(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document of ``docs(id, text, lang, source)``: its counts, ``base_failed``, ``distance`` and ``kept``."""
    vector = _vector()
    p = len(vector)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    counted = written(
        docs.select(
            F.col(id_column).alias("id"),
            F.to_json(F.struct("lang", "source")).alias("group"),
            text_statistics(F.col("text")).alias("s"),
        )
        .select("id", "group", "s.*")
        .withColumn("base_failed", base_failed)
        .withColumns({f"v_{i}": v for i, v in enumerate(vector)}),
        "text-statistics",
    )
    sound = counted.where(~F.col("base_failed")).select("group", *[f"v_{i}" for i in range(p)])
    estimates = written(robust_estimates(sound, p), "bulk")
    judged = counted.join(estimates, "group", "left").withColumn("distance", F.sqrt(_distance(p)))
    limit = math.sqrt(_chi2_point(1 - TAIL, p))
    return judged.select(
        F.col("id").alias(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"),
        "distance",
    )
