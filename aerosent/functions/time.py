"""Time expressions.  All of them assume a UTC session (see ``aerosent.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
CLOCK_FORMAT = "HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_seconds(seconds: int, name: str = "seconds") -> int:
    if not isinstance(seconds, int) or isinstance(seconds, bool) or seconds <= 0:
        raise ValueError(f"{name} must be a positive whole number of seconds, got {seconds!r}")
    return seconds


def time_bucket(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``.

    ``floor(epoch / n) * n`` in exact integer microseconds: start inclusive,
    end exclusive, correct before 1970 as well.  NULL stays NULL.
    """
    check_seconds(seconds)
    step = seconds * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def format_epoch(seconds_col) -> Column:
    """Epoch seconds (a double) as ``yyyy-MM-dd HH:mm:ss`` in UTC, fraction dropped.

    Times outside the years 1 to 9999, which that form can't hold, give NULL.
    """
    seconds = _col(seconds_col)
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799.999),
                  F.date_format(F.timestamp_seconds(F.floor(seconds)), SECOND_FORMAT))


def format_second(ts) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, fraction dropped."""
    return F.date_format(_col(ts), SECOND_FORMAT)


def clock_label(ts) -> Column:
    """24-hour clock label ``HH:mm:ss``; NULL for a NULL time."""
    return F.date_format(_col(ts), CLOCK_FORMAT)


def parse_second_text(text_col, allow_fraction: bool = True) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (optionally with a fraction) as a UTC instant.

    Anything else, including ISO ``T``/``Z`` forms and impossible dates, gives
    NULL.  A fraction is truncated to milliseconds.
    """
    c = _col(text_col)
    if allow_fraction:
        shape = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
        fmt = "yyyy-MM-dd HH:mm:ss[.SSS]"
        c = F.regexp_replace(F.regexp_replace(c, r"(\.\d+)$", "$1000"), r"(\.\d{3})\d+$", "$1")
    else:
        shape = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
        fmt = SECOND_FORMAT
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    return F.when(c.rlike(shape), F.date_trunc("millisecond", parsed))


def epoch_seconds(ts) -> Column:
    """Seconds since the epoch as a double, keeping fractions."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)
