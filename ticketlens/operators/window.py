"""The detection window: which stored tickets a detection run looks at."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_AS_OF = date(2026, 7, 1)
DEFAULT_WINDOW_DAYS = 30


def ntz_literal(value: date | datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; comparisons with it push down to Parquet."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")


@dataclass(frozen=True)
class Window:
    """A detection window.

    ``days`` counts back from ``as_of``; ``since`` names the start date instead
    (not both). With neither, the window is all of history. Tickets created on
    or after the start count, with no upper bound; undated tickets count too
    unless ``keep_undated`` is off.
    """

    as_of: date = DEFAULT_AS_OF
    days: int | None = DEFAULT_WINDOW_DAYS
    since: date | None = None
    keep_undated: bool = True

    def __post_init__(self) -> None:
        if self.days is not None and self.since is not None:
            raise ValueError("give a window length or a since date, not both")
        if self.days is not None and self.days <= 0:
            raise ValueError("window length must be positive")

    @classmethod
    def all_time(cls, as_of: date = DEFAULT_AS_OF) -> "Window":
        return cls(as_of=as_of, days=None, since=None)

    @classmethod
    def starting(cls, since: date, as_of: date = DEFAULT_AS_OF) -> "Window":
        """A window from an explicit start date; history compares ``as_of - since`` days."""
        return cls(as_of=as_of, days=None, since=since)

    @property
    def start(self) -> date | None:
        if self.since is not None:
            return self.since
        if self.days is not None:
            return self.as_of - timedelta(days=self.days)
        return None

    @property
    def length_days(self) -> int:
        """Length of the period compared against history: ``as_of - start``, at least 1."""
        start = self.start
        if start is None:
            raise ValueError("an all-time window has no length")
        return (self.as_of - start).days or 1

    def contains(self, created: Column | str = "created") -> Column:
        created = F.col(created) if isinstance(created, str) else created
        start = self.start
        if start is None:
            return F.lit(True) if self.keep_undated else created.isNotNull()
        dated = created >= ntz_literal(start)
        return (created.isNull() | dated) if self.keep_undated else dated


def in_window(tickets: DataFrame, window: Window) -> DataFrame:
    """Tickets inside ``window``; the bound is a plain predicate Catalyst pushes to the scan."""
    if window.start is None and window.keep_undated:
        return tickets
    return tickets.where(window.contains("created"))


def between(tickets: DataFrame, start: date, end: date) -> DataFrame:
    """Dated tickets with ``start <= created < end`` (midnights)."""
    c = F.col("created")
    return tickets.where((c >= ntz_literal(start)) & (c < ntz_literal(end)))
