"""Corpus jobs over a folder of tables: each reads whole tables and runs one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import (
    html_text,
    language_id,
    licenses,
    line_dedup,
    mixing,
    outliers,
    pseudonyms,
    pu_quality,
    simhash,
    templates,
    warc,
)
from ticketlens.llm.common import table
from ticketlens.session import run_folder


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by fixed rules and by its distance from the bulk of its language and source."""
    return outliers.quality_rules(table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes."""
    return mixing.mix_sources(table(spark, data_dir, "documents"), total_share=1.5, max_epochs=2.0)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose SimHash over three-word shingles differs in at most three bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, radius=3)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every line that a document with a smaller id already holds; report counts and a digest of what stays."""
    kept = line_dedup.dedup_lines(table(spark, data_dir, "documents"), min_chars=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence notices and identifier tags of every document."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a classifier learned from the trusted ones."""
    judged = pu_quality.classify(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", "held_out", "score", "predicted")


def find_benchmark_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items they hold, re-parameterised copies included."""
    return templates.find_questions(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def pseudonymise(spark: SparkSession, data_dir: str, key: str = "change-me") -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms of the same format."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives in the shared work folder and report the records read back."""
    folder = run_folder(spark, "archives")
    pages = table(spark, data_dir, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    warc.write_archives(pages, folder, revisit_from=0)
    return warc.read_archives(spark, folder).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model of those whose language is known."""
    return language_id.identify(table(spark, data_dir, "documents"))
