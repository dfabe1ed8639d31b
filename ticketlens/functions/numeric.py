"""Numeric column expressions: exact half-even rounding, display text, lenient numbers.

Everything here is a plain ``Column`` expression, so it runs inside whole-stage
codegen with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2**27 + 1: splits a double into two halves whose
# products are exact, which lets us get the exact error of a product.
_SPLITTER = 134217729.0


def _split(x: Column) -> tuple[Column, Column]:
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    return hi, x - hi


def _product_error(a: Column, b: Column, p: Column) -> Column:
    """Exact ``a * b - p`` for ``p = fl(a * b)`` (Dekker's two-product)."""
    a_hi, a_lo = _split(a)
    b_hi, b_lo = _split(b)
    return ((a_hi * b_hi - p) + a_hi * b_lo + a_lo * b_hi) + a_lo * b_lo


def _round_bound(x: Column, digits: int) -> Column:
    ax = F.abs(x)
    scale = float(10 ** (digits + 1))
    k = F.rint(ax * F.lit(scale))
    is_tie = ((k % F.lit(10.0)) == F.lit(5.0)) & ((k / F.lit(scale)) == ax)
    p = ax * F.lit(scale)
    err = _product_error(ax, F.lit(scale), p)
    direction = F.when(p != k, F.signum(p - k)).otherwise(F.signum(err))
    down = (k - F.lit(5.0)) / F.lit(10.0)
    up = (k + F.lit(5.0)) / F.lit(10.0)
    nearest = (
        F.when(direction > 0, up)
        .when(direction < 0, down)
        .when((down % F.lit(2.0)) == F.lit(0.0), down)
        .otherwise(up)
    )
    tie_value = nearest / F.lit(float(10**digits))
    magnitude = F.when(is_tie, tie_value).otherwise(F.bround(ax, digits))
    # multiply by the sign so that tiny negatives round to -0.0, as Python does
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(x < 0, -magnitude).when(x == 0, x).otherwise(magnitude)
    )


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals the way Python's ``round`` does.

    The result is the decimal nearest to the *exact binary value* of ``x``, ties
    to even: 1/16 gives 0.062 but 1/80 (stored a hair above 0.0125) gives 0.013.
    Spark's ``bround`` rounds the shortest decimal text of the double instead,
    which differs exactly when that text ends on a tie digit; those cases are
    settled here by the sign of the exact product error.

    The input is bound once as a lambda variable, so a long input expression is
    evaluated once instead of being copied into every term of the computation.
    """
    x = F.col(x) if isinstance(x, str) else x
    return F.transform(F.array(x.cast("double")), lambda v: _round_bound(v, digits))[0]


def shortest_text(x: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, with at least
    one fractional digit (``28.0``, ``1.5``, ``21.43``); ``nan`` for null.

    Doubles below 1e7 print that way already; larger ones would switch to
    exponent notation, so they go through a decimal rendering instead.
    """
    x = F.col(x) if isinstance(x, str) else x
    plain = x.cast("string")
    big = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,10)").cast("string"), "0+$", ""),
        r"\.$",
        ".0",
    )
    return (
        F.when(x.isNull(), F.lit("nan"))
        .when(F.isnan(x), F.lit("nan"))
        .when(F.abs(x) >= F.lit(1e7), big)
        .otherwise(plain)
    )


# A decimal number with optional sign, fraction and exponent, padded by spaces.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def lenient_double(text: Column | str) -> Column:
    """The number a text spells, else 0.0 (null, ``abc``, ``1,200`` all give 0.0)."""
    text = F.col(text) if isinstance(text, str) else text
    bare = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(
        text.rlike(DECIMAL_TEXT), F.coalesce(bare.try_cast("double"), F.lit(0.0))
    ).otherwise(F.lit(0.0))
