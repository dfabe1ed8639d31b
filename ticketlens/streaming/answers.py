"""Model answers that outlive the run that asked for them.

Prompts are written as files of a few prompts each and read as a stream, one file a batch, or
several where a run has so many prompts that single files would make too many batches. A
batch's answers are stored before the next one starts, so a run that stops loses the answers
of one batch at most. Started again over the same run folder it goes on behind the last stored
batch; a new run leaves out every prompt that any earlier run got a reply to. Prompts whose
call failed are asked again by the next run, but not twice by the same one.

Answers are known by a digest of the prompt: a prompt whose facts changed is a new question.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.operators import inference
from ticketlens.sources.store import AppendTable, committed_folders
from ticketlens.streaming.landing import landed_rows

ANSWERS = T.StructType(
    [T.StructField("run", T.StringType()), T.StructField("prompt_id", T.StringType()), *inference.CALL_FIELDS]
)
BATCH = 100
#: About how many batches a run has at most.
MOST_BATCHES = 50


class AnswerLog:
    """All answers of all runs, failed calls included."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = AppendTable(spark, root, ANSWERS)

    def read(self) -> DataFrame:
        return self.table.read()

    def replies(self) -> DataFrame:
        """``(prompt_id, reply)`` of the answered prompts."""
        return self.read().where("reply is not null").groupBy("prompt_id").agg(F.max("reply").alias("reply"))

    def ask(self, prompts: DataFrame, model_fn: inference.ModelFn, system: str | None, run_dir: str, batch: int = BATCH, **options) -> DataFrame:
        """``prompts`` with their ``reply``, null where the call failed, after asking for those that have none yet.

        ``run_dir`` names the run: with the folder of a run that stopped, that run goes on.
        ``options`` are those of :func:`ticketlens.operators.inference.call_model`.
        """
        run = os.path.basename(run_dir.rstrip("/"))
        identified = prompts.withColumn("prompt_id", F.sha2("prompt", 256))
        waiting = os.path.join(run_dir, "prompts")
        if not committed_folders(self.spark, waiting):
            unanswered = identified.select("prompt_id", "prompt").distinct().join(self.replies(), "prompt_id", "left_anti")
            unanswered.repartition("prompt_id").write.option("maxRecordsPerFile", batch).parquet(os.path.join(waiting, "files"))

        def answer(rows: DataFrame, epoch_id: int) -> None:
            label = f"{run}-{epoch_id:09d}"
            if not self.table.has_part(label):
                answers = inference.call_model(rows, model_fn, system, **options)
                self.table.append(answers.withColumn("run", F.lit(run)), label=label)

        folder = os.path.join(waiting, "files")
        schema = T.StructType([T.StructField("prompt_id", T.StringType()), T.StructField("prompt", T.StringType())])
        files = len(self.spark.read.schema(schema).parquet(folder).inputFiles())
        query = (
            landed_rows(self.spark, schema, folder, files_per_trigger=-(-files // MOST_BATCHES) or 1)
            .writeStream.foreachBatch(answer)
            .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return identified.join(self.replies(), "prompt_id", "left").drop("prompt_id")
