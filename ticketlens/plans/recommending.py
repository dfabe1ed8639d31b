"""Recommendation jobs over the result cache and the model call log: fingerprints,
cache lookup and reuse, reply decoding, request outcomes, ranking and run
accounting, plus cache maintenance (upsert, clear, stale entries, drift)."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.replies import RECOMMENDATION_FIELDS, unfence_column
from ticketlens.operators import cache, calls, detect, inference, rank
from ticketlens.operators import evidence as ev
from ticketlens.operators import history as hist
from ticketlens.operators.fingerprint import fingerprints
from ticketlens.operators.ordering import rank_rows
from ticketlens.operators.window import Window, in_window
from ticketlens.plans.detection import STANDARD, tickets
from ticketlens.plans.evidence import detailed_members, prompts_for
from ticketlens.session import kept, run_folder
from ticketlens.sources.store import AppendTable
from ticketlens.sources.tables import RECOMMENDATION_CACHE, read_table, table_path


def cache_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recommendation_cache")


def model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_calls")


def cache_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache log as one current entry per key."""
    return cache.latest(cache_log(spark, data_dir))


def pattern_fingerprint(
    spark: SparkSession, data_dir: str, window: Window = STANDARD, model: str = cache.DEFAULT_MODEL
) -> DataFrame:
    """Each detected pattern's result-cache key for ``model``."""
    w = in_window(tickets(spark, data_dir), window)
    patterns = detect.detect_patterns(w)
    members = detect.pattern_members(w, patterns, columns=())
    return cache.with_fingerprint(patterns, members, model).select(
        *detect.PATTERN_KEY, "ticket_count", "fingerprint"
    )


def _gated(spark, data_dir, window, model, max_patterns=20, min_tickets=3, top=20):
    """Ranked patterns (first ``top``), the significant ones flagged, with members,
    fingerprints and member order for source tickets."""
    w = in_window(tickets(spark, data_dir), window)
    ranked = kept(rank.rank_patterns(detect.detect_patterns(w), top), "ranked")
    members = detect.pattern_members(w, ranked, columns=("created",))
    gate = (F.col("rank") <= max_patterns) & (F.col("ticket_count") >= min_tickets)
    significant = cache.with_fingerprint(ranked.where(gate), members, model)
    return ranked, significant, members


def cache_lookup(
    spark: SparkSession,
    data_dir: str,
    window: Window = STANDARD,
    model: str = cache.DEFAULT_MODEL,
    force_refresh: bool = False,
) -> DataFrame:
    """Significant patterns split into cache hits and misses by fingerprint."""
    _, significant, _ = _gated(spark, data_dir, window, model)
    looked = cache.lookup(significant, cache_latest(spark, data_dir), force_refresh)
    return looked.select("rank", *detect.PATTERN_KEY, F.col("fingerprint").alias("cache_key"), "hit")


def cached_recommendations(
    spark: SparkSession, data_dir: str, window: Window = STANDARD, model: str = cache.DEFAULT_MODEL
) -> DataFrame:
    """Typed recommendations of the run's cache hits, without calling the model."""
    _, significant, members = _gated(spark, data_dir, window, model)
    hits = cache.lookup(significant, cache_latest(spark, data_dir)).where(F.col("hit"))
    typed = [F.when(F.col("_r.parsed"), F.col(f"_r.{f}")).alias(f) for f in RECOMMENDATION_FIELDS]
    out = hits.join(cache.source_order(members), detect.PATTERN_KEY, "left")
    return out.select(
        "rank",
        *detect.PATTERN_KEY,
        *typed,
        F.coalesce(F.col("_r.parsed") & F.col("_r.converted"), F.lit(False)).alias("converted"),
        "source_ticket_numbers",
    )


def decode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful model reply decoded into the six recommendation fields."""
    return calls.decode_replies(model_calls(spark, data_dir))


def model_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recommendation request: attempts, last status and outcome."""
    return calls.request_outcomes(model_calls(spark, data_dir)).select(
        "request_id", "cache_key", "model", "attempts", "last_status", "outcome"
    )


def ranked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded recommendations ranked by priority, then estimated tickets prevented."""
    ranked = calls.ranked_recommendations(calls.request_outcomes(model_calls(spark, data_dir)))
    return ranked.select("rank", "request_id", "priority", "recommendation_type", "estimate")


def total_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ranked recommendations and their summed estimate (tickets may be
    counted in several patterns; that is intended)."""
    outcomes = calls.request_outcomes(model_calls(spark, data_dir))
    good = outcomes.where(F.col("outcome").isin(calls.PARSED, calls.REPAIRED))
    return good.agg(
        F.count(F.lit(1)).alias("recommendations"),
        F.coalesce(F.sum("result_estimate"), F.lit(0)).cast("long").alias("tickets_prevented"),
    )


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current cached recommendation as a ranked display table."""
    return cache.report(cache_latest(spark, data_dir))


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets in the store and distinct keys in the result cache."""
    stored = tickets(spark, data_dir).agg(F.count(F.lit(1))).scalar()
    cached = cache_log(spark, data_dir).agg(F.count_distinct("cache_key")).scalar()
    return spark.range(1).select(stored.alias("stored_tickets"), cached.alias("cached_results"))


def run_summary(
    spark: SparkSession, data_dir: str, window: Window = STANDARD, model: str = cache.DEFAULT_MODEL
) -> DataFrame:
    """One row accounting for a recommendation run: gate, hits, fresh results,
    failures and total estimated impact."""
    ranked, significant, _ = _gated(spark, data_dir, window, model)
    looked = cache.lookup(significant, cache_latest(spark, data_dir))
    outcomes = calls.request_outcomes(model_calls(spark, data_dir))
    fresh = (
        outcomes.where(F.col("outcome").isin(calls.PARSED, calls.REPAIRED))
        .groupBy("cache_key")
        .agg(F.max_by(F.col("result_estimate"), F.struct("result_called_at", "request_id")).alias("_fresh_estimate"))
        .withColumn("_fresh", F.lit(True))
    )
    per_pattern = looked.join(fresh, looked["fingerprint"] == fresh["cache_key"], "left")
    hit_estimate = F.when(
        F.col("hit") & F.coalesce(F.col("_r.parsed") & F.col("_r.converted"), F.lit(False)), F.col("_r.estimate")
    )
    is_fresh = ~F.col("hit") & F.coalesce(F.col("_fresh"), F.lit(False))
    summary = per_pattern.agg(
        F.count_if(F.col("hit")).alias("hits"),
        F.count_if(~F.col("hit")).alias("misses"),
        F.count_if(is_fresh).alias("fresh"),
        F.coalesce(
            F.sum(F.coalesce(hit_estimate, F.lit(0))) + F.sum(F.when(is_fresh, F.col("_fresh_estimate")).otherwise(0)),
            F.lit(0),
        ).cast("long").alias("total_impact"),
    )
    considered = ranked.agg(F.count(F.lit(1))).scalar()
    below = ranked.agg(F.count_if(F.col("ticket_count") < 3)).scalar()
    return summary.select(
        considered.alias("considered"),
        below.alias("below_threshold"),
        "hits",
        "misses",
        "fresh",
        (F.col("misses") - F.col("fresh")).alias("failed"),
        "total_impact",
    )


class ResultCache:
    """The append-only result cache log, with clears recorded as markers.

    Entries written after a clear carry a higher ``run_seq`` than any entry the
    clear covers, so "cleared" is a filter on ``run_seq``, not a rewrite.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.entries = AppendTable(spark, os.path.join(root, "entries"), RECOMMENDATION_CACHE, base)
        self.clears = AppendTable(
            spark,
            os.path.join(root, "clears"),
            T.StructType([T.StructField("cleared_through", T.LongType()), T.StructField("cleared_at", T.TimestampType())]),
        )

    def log(self) -> DataFrame:
        """Live log rows (those after the latest clear)."""
        through = self.clears.read().agg(F.coalesce(F.max("cleared_through"), F.lit(-1))).scalar()
        return self.entries.read().where(F.col("run_seq") > through)

    def latest(self) -> DataFrame:
        return cache.latest(self.log())

    def max_run_seq(self) -> DataFrame:
        return self.entries.read().agg(F.coalesce(F.max("run_seq"), F.lit(0)).alias("m"))

    def clear(self) -> int:
        """Empty the cache; returns how many keys it held."""
        held = self.log().agg(F.count_distinct("cache_key")).first()[0]
        marker = self.max_run_seq().select(
            F.col("m").alias("cleared_through"), F.current_timestamp().alias("cleared_at")
        )
        self.clears.append(marker)
        return held

    def append(self, rows: DataFrame) -> str:
        """Append fresh rows (without run_seq), numbered after every existing entry."""
        base = self.max_run_seq().select("m").scalar()
        order = [F.col("created_at").asc(), F.col("_order").asc()]
        numbered = rank_rows(rows, order, name="_n").withColumn("run_seq", base + F.col("_n"))
        return self.entries.append(numbered.drop("_n", "_order"))


def cache_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty a cache seeded with the data set's log; report the keys removed."""
    store = ResultCache(spark, run_folder(spark, "cache"), base=table_path(data_dir, "recommendation_cache"))
    cleared = store.clear()
    if store.log().limit(1).count():
        raise RuntimeError("cache still holds entries after clearing")
    return spark.createDataFrame([(cleared,)], "cleared long")


def fresh_results(outcomes: DataFrame) -> DataFrame:
    """Per cache key, the freshest cacheable result of a run (latest written, then request)."""
    cacheable = outcomes.where(F.col("outcome").isin(calls.PARSED, calls.REPAIRED, calls.BAD_ESTIMATE))
    chosen = cacheable.groupBy("cache_key").agg(
        F.max_by(F.struct(*cacheable.columns), F.struct("result_called_at", "request_id")).alias("_f")
    )
    return chosen.select("_f.*")


def cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a run's fresh results into a cache seeded with the data set's log and
    return the current cache: source, model, written_at and typed priority."""
    store = ResultCache(spark, run_folder(spark, "cache"), base=table_path(data_dir, "recommendation_cache"))
    return upsert(spark, store, calls.request_outcomes(model_calls(spark, data_dir)))


def upsert(spark: SparkSession, store: ResultCache, outcomes: DataFrame) -> DataFrame:
    fresh = fresh_results(outcomes)
    current = store.latest()
    known = current.select("cache_key", "pattern_type", "account", "issue_type", "ticket_numbers")
    rows = fresh.join(known, "cache_key", "left").select(
        "cache_key",
        # a key new to the cache has no scope on record
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("pattern_type", "account", "issue_type")],
        F.coalesce("ticket_numbers", F.array().cast("array<string>")).alias("ticket_numbers"),
        F.col("result_json"),
        "model",
        F.col("result_called_at").alias("created_at"),
        F.col("request_id").alias("_order"),
    )
    store.append(rows)
    after = store.latest()
    fresh_keys = fresh.select("cache_key", F.lit(True).alias("_fresh"))
    typed = cache.typed_result("result_json")
    return after.join(fresh_keys, "cache_key", "left").select(
        "cache_key",
        F.when(F.col("_fresh"), F.lit("fresh")).otherwise(F.lit("cached")).alias("source"),
        "model",
        F.col("created_at").alias("written_at"),
        F.when(typed["parsed"], typed["priority"]).alias("priority"),
    )


def stale_cache_entries(spark: SparkSession, data_dir: str, window: Window = STANDARD) -> DataFrame:
    """Current cache entries no detected pattern can hit any more.

    Fingerprints are computed for the patterns that the cache has entries of, under the
    model names it holds (a handful, collected as a list), in one pass per pattern; an
    entry is live when its key appears among them for its own model.
    """
    w = in_window(tickets(spark, data_dir), window)
    current = cache_latest(spark, data_dir)
    scope = ["pattern_type", "account", "issue_type"]
    patterns = detect.detect_patterns(w).join(current.select(*scope), scope, "left_semi")
    members = detect.pattern_members(w, patterns, columns=())
    models = [r[0] for r in current.select("model").distinct().collect()]
    if not models:
        return current.select(
            "cache_key", "pattern_type", "account", "issue_type", "model", "created_at",
            F.size("ticket_numbers").alias("members"),
        )
    live = fingerprints(patterns, members, models).select(F.col("fingerprint").alias("cache_key"), "model")
    stale = current.join(live, ["cache_key", "model"], "left_anti")
    return stale.select(
        "cache_key", "pattern_type", "account", "issue_type", "model", "created_at",
        F.size("ticket_numbers").alias("members"),
    )


def cache_drift(
    spark: SparkSession, data_dir: str, window: Window = STANDARD, model: str = cache.DEFAULT_MODEL
) -> DataFrame:
    """For patterns whose cache entry no longer matches, how their members changed since
    the newest entry of the same scope.

    Member overlap is counted by joining member rows with the entry's exploded
    ticket numbers on (scope, ticket): each member matches at most one entry
    ticket, so the join never grows beyond the member rows.
    """
    w = in_window(tickets(spark, data_dir), window)
    patterns = detect.detect_patterns(w)
    members = detect.pattern_members(w, patterns, columns=())
    fp = cache.with_fingerprint(patterns, members, model)
    current = cache_latest(spark, data_dir).where(F.col("model") == model)
    scope = ["pattern_type", "account", "issue_type"]
    newest = current.groupBy(*scope).agg(
        F.max_by(F.struct("cache_key", "ticket_numbers"), F.col("run_seq")).alias("_e")
    ).select(
        *scope,
        F.col("_e.cache_key").alias("entry_key"),
        F.array_distinct(F.col("_e.ticket_numbers")).alias("_old"),
    )
    unmatched = fp.join(current.select(F.col("cache_key").alias("fingerprint")), "fingerprint", "left_anti")
    drifting = unmatched.join(newest, scope).select(
        *detect.PATTERN_KEY, "issue_type", "ticket_count", "entry_key", F.size("_old").alias("_old_size")
    )
    entry_tickets = newest.select(*scope, F.explode("_old").alias("ticket_number"))
    kept = (
        members.join(drifting.select(*detect.PATTERN_KEY, "issue_type"), detect.PATTERN_KEY)
        .join(entry_tickets, [*scope, "ticket_number"])
        .groupBy(*detect.PATTERN_KEY)
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    k = F.coalesce(F.col("kept"), F.lit(0).cast("long"))
    return drifting.join(kept, detect.PATTERN_KEY, "left").select(
        *detect.PATTERN_KEY,
        F.col("entry_key").alias("cache_key"),
        (F.col("ticket_count") - k).cast("long").alias("added"),
        (F.col("_old_size") - k).cast("long").alias("removed"),
        k.cast("long").alias("kept"),
    )


RECOMMENDATION_COLUMNS = [
    "rank",
    "pattern_type",
    "account",
    "group_key",
    "source",
    "cache_key",
    *RECOMMENDATION_FIELDS,
    "source_ticket_numbers",
]


def recommend(
    spark: SparkSession,
    store: DataFrame,
    results: "ResultCache | None",
    model_fn,
    run_dir: str,
    window: Window = STANDARD,
    model: str = cache.DEFAULT_MODEL,
    top: int | None = 20,
    max_patterns: int | None = 20,
    min_tickets: int = 3,
    force_refresh: bool = False,
    concurrency: int = 5,
    sleep=None,
) -> DataFrame:
    """A whole recommendation run over ``store``.

    Gate the ranked patterns, reuse cached results, build prompts with history and
    evidence for the misses, call ``model_fn`` (five at a time by default), send
    unparseable replies back once for repair, cache every parsed result, and rank
    cached and fresh recommendations together. Model output is written to
    ``run_dir`` before anything reads it, so no recomputation repeats a call. Patterns
    without an answer are listed with the reason in ``failures``.

    Without ``results`` no cache is read or written and every pattern is sent; ``top`` and
    ``max_patterns`` of None lift those limits.
    """
    def write(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(run_dir, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    w = in_window(store, window)
    ranked = write(rank.rank_patterns(detect.detect_patterns(w), top), "ranked")
    significant = rank.significant(ranked, max_patterns, min_tickets)
    members = write(detailed_members(w, significant), "members")
    if results is None:
        name = F.sha2(F.to_json(F.struct(*detect.PATTERN_KEY)), 256)
        looked = write(significant.withColumns({"fingerprint": name, "hit": F.lit(False)}), "lookup")
    else:
        with_fp = write(cache.with_fingerprint(significant, members, model), "fingerprints")
        wanted = results.log().join(with_fp.select(F.col("fingerprint").alias("cache_key")), "cache_key", "left_semi")
        # this run's entries as they stand before it appends anything, read once
        current = write(cache.latest(wanted), "cache_before")
        looked = write(
            cache.lookup(with_fp, current, force_refresh).drop("_r", "ticket_numbers", "members", "result_json"),
            "lookup",
        )
    misses = looked.where(~F.col("hit")).select(*ranked.columns, F.col("fingerprint").alias("cache_key"))
    # at most max_patterns accounts: history is aggregated for those scopes only
    prompts = prompts_for(misses, members, w, hist.history_if_windowed(store, window, misses)).select(
        *detect.PATTERN_KEY, "cache_key", "prompt"
    )
    pause = sleep or time.sleep
    call_schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in [*detect.PATTERN_KEY, "cache_key", "prompt"]]
        + inference.CALL_FIELDS
    )
    # every stage below is skipped when its (already written) input is empty, so a
    # warm re-run builds no prompts and starts no model tasks
    if misses.limit(1).count():
        first = write(
            inference.call_model(prompts, model_fn, ev.SYSTEM_PROMPT, concurrency=concurrency, sleep=pause),
            "calls",
        )
    else:
        first = spark.createDataFrame([], call_schema)
    first = first.withColumn("_d", cache.typed_result("reply"))
    unparsed = first.where(F.col("reply").isNotNull() & ~F.col("_d.parsed"))
    if unparsed.limit(1).count():
        repaired = write(
            inference.call_model(
                inference.repair_prompts(unparsed.drop("_d", "prompt", "status_code", "attempts", "error")).drop(
                    "reply"
                ),
                model_fn,
                None,
                concurrency=concurrency,
                temperature=inference.REPAIR_TEMPERATURE,
                sleep=pause,
            ),
            "repairs",
        )
    else:
        repaired = spark.createDataFrame([], call_schema)
    repaired = repaired.withColumn("_d", cache.typed_result("reply"))
    keep = [*detect.PATTERN_KEY, "cache_key", "reply", "_d"]
    parsed = first.where(F.col("_d.parsed")).select(*keep).unionByName(
        repaired.where(F.col("_d.parsed")).select(*keep)
    )
    typed = [F.col(f"_d.{f}").alias(f) for f in RECOMMENDATION_FIELDS]
    recs = parsed.where(F.col("_d.converted")).select(
        *detect.PATTERN_KEY, F.lit("model").alias("source"), "cache_key", *typed
    )
    write(_failures(first, repaired, recs), "failures")
    if results is not None:
        key_info = significant.select(*detect.PATTERN_KEY, "issue_type")
        lists = cache.member_lists(members)
        fresh_rows = parsed.join(key_info, detect.PATTERN_KEY).join(lists, detect.PATTERN_KEY).select(
            "cache_key",
            "pattern_type",
            "account",
            "issue_type",
            F.array_sort("members").alias("ticket_numbers"),
            unfence_column("reply").alias("result_json"),
            F.lit(model).alias("model"),
            F.current_timestamp().alias("created_at"),
            F.col("cache_key").alias("_order"),
        )
        results.append(fresh_rows)
        hit_rows = looked.where(F.col("hit")).select(*detect.PATTERN_KEY, F.col("fingerprint").alias("cache_key"))
        cached_recs = (
            hit_rows.join(current.select("cache_key", "result_json"), "cache_key")
            .withColumn("_d", cache.typed_result("result_json"))
            .where(F.col("_d.parsed") & F.col("_d.converted"))
            .select(*detect.PATTERN_KEY, F.lit("cache").alias("source"), "cache_key", *typed)
        )
        recs = cached_recs.unionByName(recs)
    recs = recs.join(cache.source_order(members), detect.PATTERN_KEY, "left")
    order = [
        calls.priority_order().asc(),
        F.col("estimate").desc_nulls_last(),
        F.col("pattern_type").asc(),
        F.col("account").asc(),
        F.col("group_key").asc(),
    ]
    ranked_recs = write(rank_rows(recs, order).select(*RECOMMENDATION_COLUMNS), "recommendations")
    write(_run_accounting(ranked, looked, first, repaired, parsed, max_patterns, min_tickets), "summary")
    return ranked_recs


def _failures(first: DataFrame, repaired: DataFrame, answered: DataFrame) -> DataFrame:
    """Patterns sent to the model that got no recommendation, and why."""
    calls_made = first.select(*detect.PATTERN_KEY, "error").unionByName(repaired.select(*detect.PATTERN_KEY, "error"))
    reasons = calls_made.join(answered, detect.PATTERN_KEY, "left_anti").groupBy(*detect.PATTERN_KEY)
    return reasons.agg(F.coalesce(F.max("error"), F.lit("the reply could not be read")).alias("reason"))


def _run_accounting(ranked, looked, first, repaired, parsed, max_patterns, min_tickets) -> DataFrame:
    """One row: patterns gated out, cache hits and misses, model requests, fresh results, failures."""
    considered = ranked if max_patterns is None else ranked.where(F.col("rank") <= max_patterns)
    fresh = parsed.select("cache_key").distinct()
    failed = first.join(fresh, "cache_key", "left_anti")
    return looked.agg(
        considered.agg(F.count(F.lit(1))).scalar().alias("considered"),
        considered.agg(F.count_if(F.col("ticket_count") < min_tickets)).scalar().alias("below_threshold"),
        F.count_if(F.col("hit")).alias("cache_hits"),
        F.count_if(~F.col("hit")).alias("misses"),
        first.agg(F.count(F.lit(1))).scalar().alias("model_requests"),
        repaired.agg(F.count(F.lit(1))).scalar().alias("repair_requests"),
        fresh.agg(F.count(F.lit(1))).scalar().alias("fresh_results"),
        failed.agg(F.count(F.lit(1))).scalar().alias("failed"),
    )

