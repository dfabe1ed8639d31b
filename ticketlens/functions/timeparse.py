"""Lenient parsing of export timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export date formats, tried in this order; the first that fits the whole text wins.
CREATED_FORMATS = [
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd",
    "M/d/yyyy h:mm a",
    "M/d/yyyy H:mm",
    "M/d/yyyy",
]


def lenient_timestamp(text: Column | str, formats: list[str] | None = None) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` from the first format that fits, else null.

    Each attempt is a ``try_to_timestamp``, so junk such as ``TBD`` gives null
    instead of failing the job under ANSI mode. The value is read and converted
    in the session time zone, which round-trips the wall-clock time; keep the
    session zone at UTC so no daylight-saving gap can shift a value.
    """
    text = F.col(text) if isinstance(text, str) else text
    attempts = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in (formats or CREATED_FORMATS)]
    return F.coalesce(*attempts).cast("timestamp_ntz")
