"""Jobs around recommendations: runs that resume, the review meeting's digest, and an audit of past prompts."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from ticketlens.functions.replies import RECOMMENDATION_FIELDS, decoded
from ticketlens.functions.text import one_line_excerpt
from ticketlens.operators import cache, calls, detect, evidence, history, rank
from ticketlens.operators.inference import ModelFn
from ticketlens.operators.window import Window, between, in_window
from ticketlens.plans.detection import STANDARD, tickets
from ticketlens.plans.evidence import detailed_members, prompts_for
from ticketlens.plans.recommending import cache_log, model_calls
from ticketlens.session import kept, run_folder
from ticketlens.sources.tables import read_table
from ticketlens.streaming.answers import AnswerLog


def prompted_patterns(store: DataFrame, window: Window = STANDARD, min_tickets: int = 3) -> DataFrame:
    """Every pattern of at least ``min_tickets`` tickets with its ``prompt``."""
    w = in_window(store, window)
    patterns = kept(detect.detect_patterns(w).where(F.col("ticket_count") >= min_tickets), "patterns")
    members = kept(detailed_members(w, patterns), "members")
    return kept(prompts_for(patterns, members, w, history.history_if_windowed(store, window, patterns)), "prompts")


def resumable_recommendations(prompts: DataFrame, model_fn: ModelFn, log: AnswerLog, run_dir: str, **options) -> DataFrame:
    """The typed recommendation of every pattern of ``prompts``, asking only for those that ``log`` cannot answer.

    Patterns whose call failed have a null ``reply``; ``log`` holds the reason."""
    answered = kept(log.ask(prompts.select(*detect.PATTERN_KEY, "prompt"), model_fn, evidence.SYSTEM_PROMPT, run_dir, **options), "answered")
    typed = answered.withColumn("_r", F.when(F.col("reply").isNotNull(), decoded("reply")))
    fields = [F.when(F.col("_r.parsed"), F.col(f"_r.{f}")).alias(f) for f in RECOMMENDATION_FIELDS]
    return typed.select(*detect.PATTERN_KEY, "reply", *fields)


def meeting_digest(
    spark: SparkSession, data_dir: str, window: Window = STANDARD, accounts: int = 3, days: int = 7, min_tickets: int = 3
) -> DataFrame:
    """The patterns of the accounts busiest in the last ``days``, with their trends and latest cached advice.

    The digest is also written as one text, account by account, to ``digest`` in the run folder."""
    store = tickets(spark, data_dir)
    busiest = rank.top_counts(between(store, window.as_of - timedelta(days=days), window.as_of), "account", accounts, "week_tickets")
    busiest = F.broadcast(kept(busiest.withColumnRenamed("rank", "account_rank"), "busiest"))  # a handful of rows
    theirs = store.join(busiest.select("account"), "account", "left_semi")
    patterns = detect.detect_patterns(in_window(theirs, window)).where(F.col("ticket_count") >= min_tickets)
    scope = ["pattern_type", "account", "issue_type"]
    current = cache.latest(cache_log(spark, data_dir).join(busiest.select("account"), "account", "left_semi"))
    advice = current.withColumn("_r", cache.typed_result("result_json")).where("_r.parsed and _r.truthy and _r.converted")
    newest = advice.groupBy(*scope).agg(
        F.max_by(F.struct(F.col("_r.recommended_action").alias("action"), F.col("created_at").alias("advised_at")), "run_seq").alias("_a")
    )
    digest = history.attach(patterns, history.history(theirs, window)).join(busiest, "account").join(newest, scope, "left").select(
        "account_rank", "week_tickets", *detect.PATTERN_KEY, "ticket_count", "trend_label", "_a.action", "_a.advised_at"
    )
    folder = run_folder(spark, "meeting")
    digest.write.parquet(os.path.join(folder, "patterns"))
    digest = spark.read.parquet(os.path.join(folder, "patterns"))
    digest_text(digest).write.text(os.path.join(folder, "digest"))
    return digest


def digest_text(digest: DataFrame) -> DataFrame:
    """The digest as lines of one readable document."""
    size = F.format_string("%s: %d tickets", F.col("group_key"), F.col("ticket_count"))
    line = F.concat(
        F.lit("- "), F.replace("pattern_type", F.lit("_"), F.lit(" ")), F.lit(" "), size, F.lit("; "), "trend_label",
        F.coalesce(F.concat(F.lit("\n  Advice of "), F.date_format("advised_at", "yyyy-MM-dd"), F.lit(": "), "action"), F.lit("\n  No advice yet")),
    )
    first = F.row_number().over(W.partitionBy("account_rank").orderBy(F.desc("ticket_count"), *detect.PATTERN_KEY)) == 1
    heading = F.format_string("\n%d. %s (%d tickets in the past week)\n", "account_rank", "account", "week_tickets")
    in_order = [F.col("account_rank"), F.desc("ticket_count"), *map(F.col, detect.PATTERN_KEY)]
    lines = digest.withColumn("value", F.concat(F.when(first, heading).otherwise(F.lit("")), line))
    return lines.coalesce(1).sortWithinPartitions(*in_order).select("value")


def prompt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per past request: the evidence tickets it cited, and how many have changed or gone since.

    Lines are compared by digest, so the store's texts are not shuffled."""
    prompts = read_table(spark, data_dir, "model_prompts")
    cited = F.filter(F.split("prompt_text", "\n", -1), lambda line: line.startswith("  [") & (F.instr(line, "]") > 0))
    number = F.substring_index(F.substring("line", 4, 2**31 - 1), "]", 1)
    lines = prompts.select("request_id", F.explode(cited).alias("line")).select(
        "request_id", number.alias("ticket_number"), F.sha2("line", 256).alias("shown")
    )
    text = F.concat(
        F.lit("  ["), "ticket_number", F.lit("] "), "title", F.lit(" | "), "issue_type", F.lit(" / "), "sub_issue_type", F.lit(" | "), one_line_excerpt("description")
    )
    present = tickets(spark, data_dir).select("ticket_number", F.sha2(text, 256).alias("present"))
    counted = lines.join(present, "ticket_number", "left").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("cited"),
        F.count_if(F.col("present").isNull()).alias("missing"),
        F.count_if(F.col("present") != F.col("shown")).alias("changed"),
    )
    outcomes = calls.request_outcomes(model_calls(spark, data_dir)).select("request_id", "outcome")
    return (
        prompts.select("request_id")
        .join(counted, "request_id", "left")
        .na.fill(0, ["cited", "missing", "changed"])
        .join(outcomes, "request_id", "left")
    )
