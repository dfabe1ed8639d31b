"""The corpus pipeline: from raw documents to a deduplicated, decontaminated mix.

Each stage takes the documents that the one before it kept and returns documents of the
same columns; the last one may repeat documents. Stages are written as Parquet in the shared work
folder, so a lost executor or a restart costs one stage at most.

Documents may lack ids, texts or sources, repeat, and have columns of any names: operators see
id and text alone, the rest travels with them. Empty tables pass all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import line_dedup, mixing, pu_quality, simhash, templates
from ticketlens.llm.common import table, written
from ticketlens.session import run_folder as new_folder


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id and text in one, so that operators' columns clash with none."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))


def unpacked(df: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The original columns of a packed frame, with its present text, and those ``added`` since."""
    return df.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in columns], *added)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    judged = pu_quality.classify(packed(docs), table(spark, data_dir, "labels"))
    return unpacked(judged.where("predicted = 1"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents hold; a document left without text goes.

    Where documents have ``n_chars``, it follows the text."""
    kept = line_dedup.dedup_lines(packed(docs))
    shortened = F.col("n_dropped") > 0
    kept = kept.where(~shortened | (F.length("text") > 0))
    if "n_chars" in docs.columns:
        n_chars = F.when(shortened, F.length("text").cast("long")).otherwise(F.col("rest.n_chars"))
        kept = kept.withColumn("rest", F.col("rest").withField("n_chars", n_chars))
    return unpacked(kept, docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Rows that share an id are told apart by their text, so unrelated ones stay. Those without an
    id stay, as no group can name them.
    """
    keyed = packed(docs).where("doc_id is not null").withColumn("key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed, shingle=3, radius=3, id_column="key", keep=("doc_id",))
    firsts = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key")
    known = keyed.join(firsts.hint("merge"), "key", "left_semi").dropDuplicates(["key"])
    return unpacked(known, docs.columns).unionByName(docs.where("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    keyed = docs.select(mixing.row_key("doc_id").alias("key"), "text")
    leaks = templates.find_questions(keyed, table(spark, data_dir, "benchmark"), id_column="key")
    return docs.join(written(leaks.select("key").distinct(), "leaks").alias("leaks"), mixing.row_key("doc_id") == F.col("leaks.key"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents repeated so that every source meets its target weight."""
    repeated = mixing.repeat_documents(packed(docs), mixing.mix_sources(docs))
    return unpacked(repeated, [c for c in docs.columns if c != "copy"], "copy")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    folder = new_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
