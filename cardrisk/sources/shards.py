"""Pipe-delimited shard files, held as lines: (file_name, line_no, line).

Shards are the generator's per-segment files; line 1 of each is a header that
names the 26 raw columns in landing order.  A stray ``customers.csv`` export
can sit in the same folder and is never a shard.  Fields are split on ``|``
only: commas, quotes and Unicode are ordinary text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cardrisk import schema as S
from cardrisk.functions.messages import json_object

CUSTOMER_EXPORT = "customers.csv"
LINE_SCHEMA = "file_name string, line_no int, line string"
SEPARATOR = "|"
MIN_SEPARATORS = len(S.RAW_COLUMNS) - 1


def shard_data_lines(lines: DataFrame, require: bool = True) -> DataFrame:
    """Every line after the header of every shard, unchanged; duplicates kept.

    Fails when the folder holds no shard at all, rather than returning an
    empty result.
    """
    shards = lines.filter(F.col("file_name") != F.lit(CUSTOMER_EXPORT))
    if require and not shards.select("file_name").limit(1).take(1):
        raise ValueError("no shard file found")
    return shards.filter(F.col("line_no") > 1).select("file_name", "line_no", "line")


def separator_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(SEPARATOR), F.lit("")))


def drop_malformed(lines: DataFrame) -> DataFrame:
    """Keep lines holding at least 25 separators; longer lines and empty fields pass."""
    return lines.filter(F.col("line").isNotNull() & (separator_count(F.col("line")) >= MIN_SEPARATORS))


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column, columns: list[str] = S.RAW_COLUMNS, empty_as_null: bool = True) -> dict[str, Column]:
    """Fields of a line by position; missing trailing fields are null, extra ones dropped."""
    parts = F.split(strip_carriage_return(line), r"\|", -1)
    out = {}
    for i, name in enumerate(columns, start=1):
        value = F.try_element_at(parts, F.lit(i))
        out[name] = F.when(value != F.lit(""), value) if empty_as_null else value
    return out


def parse_shard_lines(lines: DataFrame, keep_position: bool = True) -> DataFrame:
    """Data lines as the 26 raw text columns (empty fields null), optionally with their position."""
    fields = split_fields(F.col("line"))
    cols = [fields[c].alias(c) for c in S.RAW_COLUMNS]
    if keep_position:
        return lines.select("file_name", "line_no", *cols)
    return lines.select(*cols)


def live_file_messages(lines: DataFrame) -> DataFrame:
    """One JSON message per non-blank data line of each live file, without the label.

    Fields pair with the header names; missing trailing fields are null and
    an empty field stays an empty string.
    """
    data = shard_data_lines(lines, require=False)
    data = data.filter(F.trim(F.regexp_replace(F.col("line"), "\r\\z", "")) != F.lit(""))
    fields = split_fields(F.col("line"), empty_as_null=False)
    cols = [fields[c].alias(c) for c in S.LIVE_COLUMNS]
    rows = data.select("file_name", "line_no", *cols)
    return rows.select("file_name", "line_no", json_object(S.LIVE_COLUMNS).alias("msg_value"))
