"""Date handling for text dates and fetch timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_SECONDS_PER_DAY = 86_400


def strict_date(text: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else null.

    Empty text, a bare year, ``2021-2-3`` and ``2021-02-30`` all give null
    (a plain cast would read ``2021`` as a date).
    """
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def release_status(text: Column) -> Column:
    """Classify date text as 'null', 'empty', 'valid' or 'malformed'."""
    return (F.when(text.isNull(), F.lit("null"))
            .when(F.trim(text) == "", F.lit("empty"))
            .when(strict_date(text).isNotNull(), F.lit("valid"))
            .otherwise(F.lit("malformed")))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY)).cast("int"))

