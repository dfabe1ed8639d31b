"""Decoding model replies into typed recommendation fields.

Strict JSON validation (exactly one value, nothing but white space after it,
duplicate keys resolved last-wins, big integers kept) is beyond Spark's JSON
readers, which accept trailing text after an object. So the decode is one
vectorised pandas UDF around :func:`decode_reply`, a small pure function;
everything around it (dedupe, joins, ranking) stays in the JVM.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.text import strip_space

# Defaults for keys missing from a reply.
TEXT_DEFAULTS = {
    "pattern_summary": "",
    "root_cause": "",
    "recommendation_type": "process_change",
    "recommended_action": "",
    "priority": "medium",
}
ESTIMATE_KEY = "estimated_monthly_tickets_prevented"
FENCE = "```"
_INTEGER_TEXT = re.compile(r"\s*[+-]?[0-9]+\s*")
LONGEST_INTEGER = 1000
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1

DECODED = T.StructType(
    [
        T.StructField("parsed", T.BooleanType()),
        T.StructField("truthy", T.BooleanType()),
        T.StructField("pattern_summary", T.StringType()),
        T.StructField("root_cause", T.StringType()),
        T.StructField("recommendation_type", T.StringType()),
        T.StructField("recommended_action", T.StringType()),
        T.StructField("estimate", T.LongType()),
        T.StructField("priority", T.StringType()),
        T.StructField("converted", T.BooleanType()),
    ]
)

RECOMMENDATION_FIELDS = [
    "pattern_summary",
    "root_cause",
    "recommendation_type",
    "recommended_action",
    "estimate",
    "priority",
]


# Line breaks Python's str.splitlines honours.
_LINE_BREAK = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]"


def unfence_column(text: Column | str) -> Column:
    """The text without outer white space, a leading Markdown fence line and a bare closing fence."""
    raw = strip_space(F.col(text) if isinstance(text, str) else text)
    lines = F.split(raw, _LINE_BREAK, -1)
    last_bare = strip_space(F.element_at(lines, -1)) == F.lit(FENCE)
    body = F.array_join(
        F.filter(lines, lambda x, i: (i > 0) & ((i < F.size(lines) - 1) | ~last_bare)), "\n"
    )
    return F.when(raw.startswith(FENCE), body).otherwise(raw)


def _text(obj: dict, key: str):
    if key not in obj:
        return TEXT_DEFAULTS[key]
    value = obj[key]
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    # half of a surrogate pair has no UTF-8 form
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _integer(digits: str) -> int | float:
    """A JSON integer; one too long for any estimate counts as infinite."""
    return int(digits) if len(digits) <= LONGEST_INTEGER else math.inf


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _estimate(obj: dict) -> int | None:
    """The reply's ticket estimate, or None when it cannot be read as an integer."""
    if ESTIMATE_KEY not in obj:
        return 0
    value = obj[ESTIMATE_KEY]
    if isinstance(value, bool):
        number = int(value)
    elif isinstance(value, int):
        number = value
    elif isinstance(value, float):
        if not math.isfinite(value):
            return None
        number = int(value)
    elif isinstance(value, str) and len(value) <= LONGEST_INTEGER and _INTEGER_TEXT.fullmatch(value):
        number = int(value.strip())
    else:
        return None
    return number if _LONG_MIN <= number <= _LONG_MAX else None


def decode_reply(text: str | None) -> dict | None:
    """Decode one JSON text; None for a null text."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_int=_integer, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return {"parsed": False, "truthy": False, "converted": False}
    if not isinstance(value, dict):
        return {"parsed": False, "truthy": bool(value), "converted": False}
    estimate = _estimate(value)
    out = {key: _text(value, key) for key in TEXT_DEFAULTS}
    out.update(parsed=True, truthy=bool(value), estimate=estimate, converted=estimate is not None)
    return out


_FLAGS = ("parsed", "truthy", "converted")


@F.pandas_udf(DECODED)
def _decode_batch(texts: pd.Series) -> pd.DataFrame:
    rows = [decode_reply(t) if isinstance(t, str) else None for t in texts]
    columns = {}
    for name in DECODED.fieldNames():
        values = [r.get(name) if r else None for r in rows]
        if name in _FLAGS:
            columns[name] = pd.array(values, dtype="boolean")
        elif name == "estimate":
            columns[name] = pd.array(values, dtype="Int64")
        else:
            columns[name] = pd.Series(values, dtype=object).to_numpy()
    return pd.DataFrame(columns)


def decoded(text: Column | str, fenced: bool = True) -> Column:
    """Struct of ``parsed``, ``truthy``, the six recommendation fields and ``converted``.

    Fields are null when the text is not a JSON object; ``estimate`` is null and
    ``converted`` false when the estimate cannot be read as an integer.
    With ``fenced`` a Markdown fence around the object is taken off first.
    """
    text = F.col(text) if isinstance(text, str) else text
    return _decode_batch(unfence_column(text) if fenced else text)
