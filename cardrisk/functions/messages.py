"""One JSON object per transaction: encoding rows into messages and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cardrisk import schema as S


def json_object(columns: list[str], keep_nulls: bool = True) -> Column:
    """A JSON object of the given text columns (explicit nulls unless ``keep_nulls`` is false)."""
    options = {"ignoreNullFields": "false" if keep_nulls else "true"}
    return F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]), options)


def encode_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Messages (msg_key, msg_value): a null key and the row as UTF-8 JSON bytes."""
    cols = columns or [c for c in S.RAW_COLUMNS if c in df.columns]
    return df.select(
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(json_object(cols), "UTF-8").alias("msg_value"),
    )


def decode_values(messages: DataFrame, value: str = "msg_value", columns: list[str] = S.RAW_COLUMNS,
                  keep: list[str] | None = None) -> DataFrame:
    """Raw rows from message values: each column takes its key's string value.

    A missing or null key gives null; a value that is not a JSON object (cut
    off, invalid, or JSON null) gives a row whose columns are all null, and
    the row is kept.  Columns named in ``keep`` (such as ``msg_ts``) are
    carried along in front.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    parsed = F.from_json(F.col(value).cast("string"), schema)
    # Unpacked as a one-row table, since Spark parses the text again for each use of a field taken from it.
    return messages.select(*(keep or []), F.inline(F.array(parsed)))
