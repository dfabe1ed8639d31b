"""Content fingerprints of patterns: SHA-256 of ``type|account|issue|T|model`` where
``T`` is the members' ticket numbers sorted by code point and joined by ``,``.

SHA-256 is sequential, so a pattern's sorted members pass through one hasher. They are
dealt out by pattern, sorted within the partition and streamed: per Arrow batch, each
pattern's ticket numbers are joined and fed to its hasher at once, so memory stays at
one batch however large a pattern grows. Digests for several model names come from one
pass: the hasher before the ``|model`` suffix is copied once per model.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ticketlens.operators.detect import PATTERN_KEY

OUTPUT = T.StructType(
    [
        T.StructField("pattern_type", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("group_key", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
    ]
)


def _hash_stream(models: list[str]):
    suffixes = [(m, ("|" + m).encode("utf-8")) for m in models]

    def digests(key, hasher):
        rows = []
        for model, suffix in suffixes:
            h = hasher.copy()
            h.update(suffix)
            rows.append((*key, model, h.hexdigest()))
        return rows

    def run(batches):
        current, hasher = None, None
        for pdf in batches:
            done = []
            for key, rows in pdf.groupby([*PATTERN_KEY, "issue_type"], sort=False):
                numbers = ",".join(rows["ticket_number"]).encode("utf-8")
                if key == current:
                    hasher.update(b"," + numbers)
                    continue
                if current is not None:
                    done.extend(digests(current[:3], hasher))
                ptype, account, _, issue = current = key
                hasher = hashlib.sha256(f"{ptype}|{account}|{issue}|".encode("utf-8") + numbers)
            yield pd.DataFrame(done, columns=OUTPUT.fieldNames())
        if current is not None:
            yield pd.DataFrame(digests(current[:3], hasher), columns=OUTPUT.fieldNames())

    return run


def fingerprints(patterns: DataFrame, members: DataFrame, models: Iterable[str]) -> DataFrame:
    """``(pattern key, model, fingerprint)`` for every pattern and model.

    ``patterns`` needs the pattern key and ``issue_type``; ``members`` the pattern key
    and ``ticket_number``.
    """
    models = list(dict.fromkeys(models))
    if not models:
        raise ValueError("at least one model name is needed")
    ordered = (
        members.select(*PATTERN_KEY, "ticket_number")
        .join(patterns.select(*PATTERN_KEY, "issue_type"), PATTERN_KEY)
        .repartition(*PATTERN_KEY)
        .sortWithinPartitions(*PATTERN_KEY, "ticket_number")
    )
    return ordered.mapInPandas(_hash_stream(models), OUTPUT)
