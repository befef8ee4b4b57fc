"""Local event time from the transaction's date and time text.

``unix_time`` is a different clock (UTC epoch seconds); calendar parts are
always taken from the local date and time text.
"""

from pyspark.sql import Column, functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def event_timestamp(date_col: Column, time_col: Column) -> Column:
    """Date and time joined by one space, parsed strictly; null when invalid."""
    return F.try_to_timestamp(F.concat(date_col, F.lit(" "), time_col), F.lit(EVENT_TIME_FORMAT))


def parse_date(col: Column) -> Column:
    """A strict ``yyyy-MM-dd`` date; null for impossible or other text."""
    return F.try_to_date(col, "yyyy-MM-dd")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Hour 0-23, weekday 1 = Sunday to 7 = Saturday, and month 1-12."""
    return {
        "hour": F.hour(ts),
        "day_of_week": F.dayofweek(ts),
        "month": F.month(ts),
    }


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole years from ``birth`` to ``as_of``; a birthday on ``as_of`` counts."""
    years = F.year(as_of) - F.year(birth)
    before_birthday = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth))
    )
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")
