"""Date conversions with the strict rules the declared tables need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MICROS_PER_DAY = 86_400_000_000


def iso_date(text: Column | str) -> Column:
    """Date for text that is exactly ``YYYY-MM-DD`` naming a real day.

    Years 0001 to 9999 of the proleptic Gregorian calendar are accepted;
    anything else (other separators, surrounding spaces, a bare year,
    31 February, year 0000) gives NULL instead of failing the job.
    """
    text = F.col(text) if isinstance(text, str) else text
    shaped = text.rlike(_ISO_DATE) & (F.substring(text, 1, 4) != "0000")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def is_bad_date_text(text: Column | str) -> Column:
    """True for non-null text that :func:`iso_date` cannot convert."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & iso_date(text).isNull()


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))
