"""Date and ``timestamp_ntz`` expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hour,
    length,
    lit,
    make_timestamp_ntz,
    month,
    nullif,
    regexp_replace,
    regexp_substr,
    unix_date,
    when,
    year,
)

from rollmatch.schema import PLACEHOLDER_BIRTHDATE


def calendar_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date from year 0001 onward. Return null for invalid dates or other formats."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def lenient_birthdate(value: Column) -> Column:
    """Parse a birthdate (ISO date, ISO timestamp or ``dd/MM/yyyy``). Return null if it is unknown or invalid."""
    text = value.cast("string")
    year_first = regexp_replace(
        text, r"\A\s*([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$2-$1"
    )
    looks_like_iso = (length(text) == len("yyyy-MM-dd")) & (text.substr(5, 1) == "-")
    iso_date = when(looks_like_iso, text).otherwise(
        regexp_substr(year_first, lit("[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    )
    return nullif(iso_date, lit(PLACEHOLDER_BIRTHDATE)).try_cast("date")


def hour_start(instant: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which depends on the session time zone and its DST transitions."""
    day = instant.cast("date")
    return make_timestamp_ntz(
        year(day), month(day), F.day(day), hour(instant), lit(0), lit(0)
    )


def epoch_day(instant: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(instant.cast("date"))
