"""Writes web pages as WARC archives and reads archives back by verified record boundaries.

Writing: a page becomes a ``response`` record with its payload, or a ``revisit`` record
that names the page with the smallest id among those with an equal payload. Spark's
text writer puts the records into files, so any file system it knows will do.

Reading: files are cut wherever a line begins like a record, which may also happen
inside a payload. Every task reports its candidates with the offset of the successor
that their stated length implies. Pointer jumping then starts at offset 0 of each file and
doubles the distance covered in every pass; candidates that are never reached are payload,
and their bytes go back to the record that contains them. A file whose chain of records does
not end with the file is damaged and raises an error.

Null payloads are written as empty ones. Empty tables give no records. Equal payloads of at least
``revisit_from`` bytes count as revisits. Repeated rows give a record each; a page without an id
gives a response without one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.common import written

END = "\r\n\r\n"
MAGIC = "WARC/1."
#: Its first byte appears once in it. Spark's reader can miss a separator that overlaps itself where a buffer ends.
_CUT = ("\n" + MAGIC).encode()
_RECORD = "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string"
_PIECE = f"file string, block long, at long, size long, next long, whole boolean, {_RECORD}"


def payload_digest(payload: Column) -> Column:
    """Upper-case base-32 SHA-1 of the payload's bytes."""
    digest = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, folder: str, revisit_from: int = 0, records_per_file: int = 1000, compression: str = "gzip"
) -> None:
    """Writes ``pages(id, url, payload)``, ids being unique numbers, as archives under ``folder``."""
    payload = F.coalesce("payload", F.lit(""))
    pages = pages.select("id", "url", "payload", payload_digest(payload).alias("digest"))
    digests = written(
        pages.where((F.octet_length(payload) >= revisit_from) & F.col("id").isNotNull()).select("id", "digest"), "page-digests"
    )
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = written(digests.join(firsts, "digest").where("id > first").select("id", "digest", "first").distinct(), "revisits")
    header = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    urn = lambda value: F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("first").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"),
        F.lit(END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, payload))
    record = F.concat(
        F.lit(MAGIC + "1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        header("WARC-Record-ID", urn(F.col("id"))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, header("WARC-Refers-To", urn(F.col("first")))).otherwise(""),
        F.when(revisit, header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length("block").cast("string")),
        F.lit(END),
        F.col("block"),
    )
    (
        pages.join(again, ["id", "digest"], "left")
        .withColumn("block", block)
        .select(record.alias("value"))
        .write.option("lineSep", END)
        .option("maxRecordsPerFile", records_per_file)
        .option("compression", compression)
        .text(folder)
    )


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(piece: bytes) -> tuple:
    """``(length, whole, record...)`` of the record that ``piece`` begins with, its first bytes up to the
    version left out. ``length`` is None if this is no record, and ``whole`` false if its end is missing."""
    head, found, rest = piece.partition(END.encode())
    fields = _fields(head)
    stated = fields.get("content-length", "")
    if not found or not stated.isdigit():
        return None, False, *[None] * 6
    length = len(MAGIC) + len(head) + len(found) + int(stated) + len(END)
    whole = len(rest) >= int(stated)
    http, _, payload = rest[: int(stated)].partition(END.encode())
    name = lambda field: fields.get(field, "").removeprefix("<urn:page:").removesuffix(">") or None
    revisit = fields.get("warc-type") == "revisit"
    size, digest = len(payload), None
    if revisit:
        size = int(_fields(http).get("content-length", "0") or 0)
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    elif whole:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return length, whole, name("warc-record-id"), fields.get("warc-type"), name("warc-refers-to"), fields.get("warc-target-uri"), size, digest


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of the files from one line that begins like a record to the next."""
    return (
        spark.read.option("lineSep", _CUT.decode())
        .text(folder)
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("bytes"))
    )


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Each piece with its place behind the start of its block."""
    block, at = None, 0
    for rows in batches:
        for file, start, piece in zip(rows["file"], rows["block"], rows["bytes"]):
            if (file, start) != block:
                block, at = (file, start), 0
            size = len(piece) + len(_CUT)
            yield file, start, at, size, piece.removeprefix(MAGIC.encode()) if start == at == 0 else piece
            at += size


def _grouped(rows: Iterator[tuple], columns: list[str], n: int = 500) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == n:
            yield pd.DataFrame(held, columns=columns)
            held = []
    yield pd.DataFrame(held, columns=columns)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = ((file, block, at, size, *read_record(piece)) for file, block, at, size, piece in _placed(batches))
    for found in _grouped(rows, _names(_PIECE)):
        yield found.astype({"next": "Int64", "payload_bytes": "Int64"})


def reached(chain: DataFrame) -> DataFrame:
    """``(file, start)`` of the records of ``chain(file, start, next)`` that a walk from offset 0 meets."""
    step = written(chain.select("file", "start", "next", (F.col("start") == 0).alias("met")), "record-chain")
    known = 0
    while (now := step.where("met").count()) > known:
        known = now
        onward = step.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        arrived = step.where("met").select("file", F.col("next").alias("start"), F.lit(True).alias("new"))
        step = written(
            step.join(onward, ["file", "next"], "left")
            .join(arrived, ["file", "start"], "left")
            .select("file", "start", F.col("after").alias("next"), (F.col("met") | F.col("new").isNotNull()).alias("met")),
            "record-chain",
        )
    return step.where("met").select("file", "start")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives under ``folder``: ids, type, address, payload size and digest."""
    found = written(_pieces(spark, folder).mapInPandas(_candidates, _PIECE), "record-candidates")
    in_order = Window.partitionBy("file").orderBy("block")
    blocks = found.groupBy("file", "block").agg(F.sum("size").alias("length"))
    bases = blocks.select("file", "block", (F.sum("length").over(in_order) - F.col("length")).alias("base"))
    start = F.greatest(F.col("base") + F.col("at") - len(MAGIC), F.lit(0))
    # the first piece has no cut before it, so what follows it lies that much further ahead
    placed = written(
        found.join(bases, ["file", "block"]).withColumn("start", start).withColumn("next", F.col("start") + F.col("next")), "record-places"
    )
    real = reached(placed.select("file", "start", "next")).withColumn("real", F.lit(True))
    marked = placed.join(real, ["file", "start"], "left")
    _check_ends(marked)
    records = marked.where("real and whole").select(*_names(_RECORD))
    cut_up = marked.where("real and not whole").select("file", F.col("start").alias("owner"), F.col("next").alias("end"))
    if cut_up.isEmpty():
        return records
    return records.unionByName(_rejoined(spark, folder, placed, written(cut_up, "cut-records")))


def _check_ends(marked: DataFrame) -> None:
    """Raises an error if the last record of a file does not end where the file does."""
    length = F.max(F.col("base") + F.col("at") + F.col("size")) - len(_CUT)
    ends = marked.groupBy("file").agg(F.max(F.when(F.col("real"), F.col("next"))).alias("end"), length.alias("length"))
    for file, end, length in ends.where(~F.col("end").eqNullSafe(F.col("length"))).take(1):
        raise ValueError(f"{file} is damaged: its records lead to byte {end or 0} of {length}")


def _rejoined(spark: SparkSession, folder: str, placed: DataFrame, cut_up: DataFrame) -> DataFrame:
    """Records with a line inside their payload that begins like a record, read from all their pieces."""
    latest = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = cut_up.withColumnRenamed("owner", "start")
    owned = (
        placed.select("file", "block", "at", "start")
        .join(ends, ["file", "start"], "left")
        .withColumn("owner", F.last(F.when(F.col("end").isNotNull(), F.struct("start", "end")), ignorenulls=True).over(latest))
        .where(F.col("start") < F.col("owner.end"))
        .select("file", "block", "at", "start", F.col("owner.start").alias("owner"))
    )

    def with_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((file, block, at, piece) for file, block, at, _, piece in _placed(batches))
        yield from _grouped(rows, ["file", "block", "at", "bytes"])

    @F.pandas_udf(_RECORD)
    def read(records: pd.Series) -> pd.DataFrame:
        rows = [read_record(_CUT.join(piece["bytes"] for piece in pieces))[2:] for pieces in records]
        return pd.DataFrame(rows, columns=_names(_RECORD))

    pieces = _pieces(spark, folder).mapInPandas(with_bytes, "file string, block long, at long, bytes binary")
    whole = (
        pieces.join(owned, ["file", "block", "at"])
        .groupBy("file", "owner")
        .agg(F.sort_array(F.collect_list(F.struct("start", "bytes"))).alias("pieces"))
    )
    return whole.select(read("pieces").alias("r")).select("r.*")
