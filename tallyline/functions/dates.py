"""Statement dates.

A usable transaction date is an ISO day, optionally followed by a space and a
time of day. The time is dropped: a transaction at 14:30 counts on its day.
Anything else (``DD/MM/YYYY``, blanks, impossible days) is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Offsets, in days, of the lookback cutoffs attached to every anchor date.
LOOKBACK_DAYS = (30, 60, 90, 180, 365)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_day(c: Column | str) -> Column:
    """The ``date`` of a trimmed ``YYYY-MM-DD[ HH:MM:SS]`` text, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(ISO_DAY_PATTERN), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def day_start(c: Column | str) -> Column:
    """A ``date`` as a zone-less timestamp at midnight."""
    return _col(c).cast("timestamp_ntz")


def cutoff_columns(anchor_day: Column | str, prefix: str = "most_recent_statement_date") -> list[Column]:
    """The five ``<prefix>_minus_<n>d`` date columns for an anchor day."""
    a = _col(anchor_day)
    return [F.date_sub(a, n).alias(f"{prefix}_minus_{n}d") for n in LOOKBACK_DAYS]


def iso_week_monday(c: Column | str) -> Column:
    """Monday of the ISO week holding a date."""
    return F.date_trunc("week", _col(c)).cast("date")
