"""Row-level features: typing, calendar parts and distances.

All of these are projections, so they fuse into one whole-stage-codegen span
with the scan and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from cardrisk import schema as S
from cardrisk.functions.calendar import calendar_parts, event_timestamp
from cardrisk.functions.geo import euclidean_degrees, haversine_km
from cardrisk.functions.parse import parse_double, parse_int, parse_long

_PARSERS = {
    **{c: (parse_double, T.DoubleType()) for c in S.DOUBLE_COLUMNS},
    **{c: (parse_int, T.IntegerType()) for c in S.INT_COLUMNS},
    **{c: (parse_long, T.LongType()) for c in S.LONG_COLUMNS},
}


def cast_transactions(df: DataFrame) -> DataFrame:
    """Type the numeric raw columns in place; other columns stay text.

    Columns that are already typed are left alone, so typing twice is a no-op,
    and columns that are absent (such as the label on live rows) are skipped.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    changes = {}
    for name, (parser, target) in _PARSERS.items():
        if name not in types:
            continue
        if isinstance(types[name], T.StringType):
            changes[name] = parser(F.col(name))
        elif types[name] != target:
            changes[name] = F.col(name).cast(target)
    return df.withColumns(changes) if changes else df


def add_calendar(df: DataFrame) -> DataFrame:
    """Add ``timestamp``, ``hour``, ``day_of_week`` and ``month`` from the local text."""
    ts = event_timestamp(F.col("trans_date"), F.col("trans_time"))
    df = df.withColumn("timestamp", ts)
    return df.withColumns(calendar_parts(F.col("timestamp")))


def add_distances(df: DataFrame) -> DataFrame:
    """Add ``distance`` (degrees) and ``haversine_distance`` (km), home to merchant."""
    home = (F.col("lat"), F.col("long"))
    shop = (F.col("merch_lat"), F.col("merch_long"))
    return df.withColumns({
        "distance": euclidean_degrees(*home, *shop),
        "haversine_distance": haversine_km(*home, *shop),
    })


def row_features(df: DataFrame) -> DataFrame:
    """Typing, calendar parts and both distances: everything that needs one row only."""
    return add_distances(add_calendar(cast_transactions(df)))
