"""Batch inference over a prompt table with a caller-supplied model function.

``call_model`` repartitions the prompts into ``concurrency`` partitions, so at
most that many calls are in flight across the whole cluster, and each task
walks its prompts with ``mapInPandas``, retrying transient failures with
exponential back-off. The result must be written out before anything else
reads it (see :func:`ticketlens.plans.recommending.recommend`): Spark may
recompute a lineage, and a recomputation would call the model again.

If an executor is lost mid-task, Spark retries that task and its prompts are sent
again: calls are at-least-once, and the cache write that follows is idempotent by
key, so a retry costs calls but never duplicates results.

``model_fn(system, prompt, temperature, max_tokens) -> str`` returns the reply
text, or raises :class:`ModelCallError` carrying an HTTP status (``None`` for a
transport failure).
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.replies import unfence_column

# HTTP statuses worth retrying; a transport failure (status None) is retried too.
TRANSIENT_STATUSES = {429, 500, 502, 503, 504}
CONCURRENCY = 5
MAX_ATTEMPTS = 3
TEMPERATURE = 0.2
REPAIR_TEMPERATURE = 0.0
MAX_TOKENS = 2048

ModelFn = Callable[[str | None, str, float, int], str]


class ModelCallError(Exception):
    """A failed model call; ``status`` is the HTTP status or None for transport errors."""

    def __init__(self, status: int | None, message: str = ""):
        super().__init__(message or f"model call failed with status {status}")
        self.status = status


def backoff_seconds(attempt: int) -> float:
    """Sleep after failed attempt ``attempt`` (1-based): 1, 2, 4 ... seconds."""
    return float(2 ** (attempt - 1))


CALL_FIELDS = [
    T.StructField("reply", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
]


def call_with_retries(
    model_fn: ModelFn,
    system: str | None,
    prompt: str,
    temperature: float,
    max_tokens: int,
    max_attempts: int,
    sleep: Callable[[float], None],
    backoff: Callable[[int], float],
) -> tuple[str | None, int | None, int, str | None]:
    """One request: (reply, status, attempts, error). Non-transient errors stop at once."""
    last_status, last_error = None, None
    for attempt in range(1, max_attempts + 1):
        try:
            return model_fn(system, prompt, temperature, max_tokens), 200, attempt, None
        except ModelCallError as exc:
            last_status, last_error = exc.status, str(exc)
            if exc.status is not None and exc.status not in TRANSIENT_STATUSES:
                return None, exc.status, attempt, last_error
        except (OSError, TimeoutError) as exc:
            last_status, last_error = None, str(exc) or type(exc).__name__
        except Exception as exc:  # a fault of the model function costs its own prompt only
            return None, None, attempt, f"{type(exc).__name__}: {exc}"
        if attempt < max_attempts:
            sleep(backoff(attempt))
    return None, last_status, max_attempts, last_error


def call_model(
    prompts: DataFrame,
    model_fn: ModelFn,
    system: str | None,
    prompt_col: str = "prompt",
    concurrency: int = CONCURRENCY,
    temperature: float = TEMPERATURE,
    max_tokens: int = MAX_TOKENS,
    max_attempts: int = MAX_ATTEMPTS,
    sleep: Callable[[float], None] = time.sleep,
    backoff: Callable[[int], float] = backoff_seconds,
) -> DataFrame:
    """Every prompt row plus ``reply``, ``status_code``, ``attempts`` and ``error``.

    A failed row keeps a null reply and does not stop the others.
    """
    schema = T.StructType(prompts.schema.fields + CALL_FIELDS)

    def run(batches):
        for pdf in batches:
            results = [
                call_with_retries(model_fn, system, p, temperature, max_tokens, max_attempts, sleep, backoff)
                for p in pdf[prompt_col]
            ]
            out = pdf.copy()
            out["reply"] = [r[0] for r in results]
            out["status_code"] = pd.array([r[1] for r in results], dtype="Int32")
            out["attempts"] = pd.array([r[2] for r in results], dtype="Int32")
            out["error"] = [r[3] for r in results]
            yield out

    return prompts.repartition(concurrency).mapInPandas(run, schema)


REPAIR_INSTRUCTION = "Rewrite the following as one valid JSON object, with no commentary and no Markdown:\n"


def repair_prompts(replies: DataFrame) -> DataFrame:
    """Prompts asking the model to re-emit an unparseable reply as bare JSON."""
    return replies.withColumn("prompt", F.concat(F.lit(REPAIR_INSTRUCTION), unfence_column("reply")))
