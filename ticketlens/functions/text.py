"""Text column expressions used by ingest, detection and evidence building."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that exports use for "no value"; an exact match reads as null.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Unicode white space plus the four ASCII separator controls (0x1C-0x1F), the
# set Python's ``str.strip`` removes. ``(?U)`` makes ``\s`` Unicode-aware in Java.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

PRIMARY_TAG = "(primary)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_EDGE_CHAR = r"(?U)[\s\x1c-\x1f]"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only drops spaces).

    The regular expression only runs when the first or last character is white
    space, so long texts that need no stripping cost two one-character checks.
    """
    c = _col(c)
    edge = F.substring(c, 1, 1).rlike(_EDGE_CHAR) | F.substring(c, -1, 1).rlike(_EDGE_CHAR)
    return F.when(edge, F.regexp_replace(c, _EDGE_SPACE, "")).otherwise(c)


def null_if_missing(c: Column | str) -> Column:
    """Null when the cell is exactly one of :data:`MISSING_TOKENS`."""
    c = _col(c)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def primary_contact(resources: Column | str) -> Column:
    """The primary technician of a ``;``-separated resources list.

    The first part whose lower-cased text holds ``(primary)`` wins, with the
    lower-case tag removed (``Lee (Primary)`` keeps its tag and stays whole);
    otherwise the first part. The result is stripped; ``''`` gives ``''``.
    """
    parts = F.split(_col(resources), ";", -1)
    tagged = F.filter(parts, lambda p: F.lower(p).contains(PRIMARY_TAG))
    chosen = F.coalesce(
        F.replace(F.get(tagged, 0), F.lit(PRIMARY_TAG), F.lit("")),
        F.get(parts, 0),
        F.lit(""),
    )
    return strip_space(chosen)


def short_description(description: Column | str, length: int = 300) -> Column:
    """First ``length`` code points of the description, stripped."""
    return strip_space(F.substring(_col(description), 1, length))


def one_line_excerpt(description: Column | str, length: int = 250) -> Column:
    """First ``length`` code points with each line feed turned into a space."""
    return F.replace(F.substring(_col(description), 1, length), F.lit("\n"), F.lit(" "))
