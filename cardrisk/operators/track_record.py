"""What was known about a card and a merchant before each transaction.

Earlier rows are those with a strictly smaller ``unix_time``, however long ago.

Counts of earlier rows are running totals per day, plus the totals of the days
before, so a busy card or merchant is spread over its days.

How many earlier amounts of the card lie below a row's own is a count in two
dimensions, time and amount.  It is taken per card inside tasks.  A card with
more than ``most`` rows is cut into blocks of about ``most`` rows, once by
amount and once by time.  An earlier, lower amount then lies in the same block
of amounts, in the same block of times, or in smaller blocks of both.  The first
two are counted inside their block, the third from the blocks' sizes.  A single
amount or second with more than ``most`` rows is a block of its own, in which
nothing is lower or earlier, so it can be cut anywhere.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cardrisk.operators.velocity import DAY
from cardrisk.session import cut_lineage, ship_by_value

INPUTS = ["trans_num", "cc_num", "unix_time", "amt", "merchant", "is_fraud"]
OUTPUTS = {
    "card_txns_before": "long",
    "amt_share_below": "double",
    "new_merchant": "boolean",
    "merchant_labelled_before": "long",
    "merchant_frauds_before": "long",
}


def earlier_and_lower(group: np.ndarray, time: np.ndarray, value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each row, the weight of its group's rows with both a smaller time and a smaller value.

    Rows are put in order of value and looked at one bit of their time rank
    after the other.  Two rows first differ in exactly one bit; there, the row
    with the 1 counts the rows with a 0 that come before it.
    """
    by_time = np.lexsort((time, group))
    new = np.r_[False, (np.diff(group[by_time]) != 0) | (np.diff(time[by_time]) != 0)]
    rank = np.empty(len(time), np.int64)
    rank[by_time] = np.cumsum(new)
    # Of equal values the latest comes first, so that none counts another.
    order = np.lexsort((-time, value, group))
    found = np.zeros(len(time), np.int64)
    _, first = np.unique(group[order], return_index=True)
    sums = np.r_[0, np.cumsum(weight[order])]
    found[order] = -np.repeat(sums[first], np.diff(np.r_[first, len(order)]))  # earlier groups rank lower throughout
    for bit in reversed(range(int(rank.max(initial=0)).bit_length())):
        r = rank[order]
        one = (r >> bit) & 1 == 1
        zeros = np.where(one, 0, weight[order])
        upto = np.cumsum(zeros)
        starts = np.r_[True, np.diff(r >> (bit + 1)) != 0]
        before = np.maximum.accumulate(np.where(starts, upto - zeros, 0))
        found[order[one]] += (upto - before)[one]
        order = order[np.argsort(r >> bit, kind="stable")]
    return found


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join record batches sorted by ``keys`` so that no group is cut; with each table come its rows' group numbers."""
    def numbered(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts)
        key = table.select(keys).to_pandas()
        return table, (key != key.shift()).any(axis=1).cumsum().to_numpy(np.int64)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        # The last row held tells whether this batch continues its group.
        _, groups = numbered([*(b.slice(b.num_rows - 1) for b in held[-1:]), batch])
        start = int(np.searchsorted(groups, groups[-1])) - bool(held)
        if start >= 0 and (held or start):
            yield numbered([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(max(start, 0)))
    if held:
        yield numbered(held)


def _count_below(rows: DataFrame, keys: list[str], time: str, value: str, name: str, weight: str | None = None) -> DataFrame:
    """Add, as ``name``, how many rows of the same ``keys`` have a smaller ``time`` and a smaller ``value``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, keys):
            weights = table[weight].to_numpy() if weight else np.ones(len(group), np.int64)
            below = earlier_and_lower(group, table[time].to_numpy(), table[value].to_numpy(), weights)
            yield from table.append_column(name, pa.array(below)).to_batches()

    ship_by_value(sys.modules[__name__])
    placed = rows.repartition(*keys).sortWithinPartitions(*keys)
    return placed.mapInArrow(count, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, {name} long")


def _blocks(rows: DataFrame, column: str, name: str, most: int) -> DataFrame:
    """The block of each card's values of ``column``: ascending numbers, odd ones for a value with over ``most`` rows."""
    counts = rows.groupBy("cc_num", column).agg(F.count(F.lit(1)).alias("_n"))
    smaller = Window.partitionBy("cc_num").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_n").over(smaller), F.lit(0))
    return counts.select("cc_num", column, (2 * F.floor(start / most) + (F.col("_n") > most).cast("long")).alias(name))


def amounts_below(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Add ``_below``, how many earlier rows of the card have a lower amount; card, time and amount aren't null."""
    busy = cut_lineage(rows.groupBy("cc_num").count().where(F.col("count") > most).select("cc_num"))
    quiet = _count_below(rows.join(busy, "cc_num", "left_anti"), ["cc_num"], "unix_time", "amt", "_below")
    if busy.isEmpty():
        return quiet
    cut = rows.join(busy, "cc_num", "left_semi")
    cut = cut.join(_blocks(cut, "amt", "_low", most), ["cc_num", "amt"]).join(_blocks(cut, "unix_time", "_when", most), ["cc_num", "unix_time"])
    cut = cut_lineage(cut.withColumns({
        "_low_part": F.when(F.col("_low") % 2 == 1, F.col("_when")).otherwise(-1),
        "_when_part": F.when(F.col("_when") % 2 == 1, F.col("_low")).otherwise(-1),
    }))
    sizes = cut.groupBy("cc_num", "_when", "_low").agg(F.count(F.lit(1)).alias("_size"))
    sizes = _count_below(sizes, ["cc_num"], "_when", "_low", "_in_smaller", "_size").drop("_size")
    cut = _count_below(cut, ["cc_num", "_low", "_low_part"], "unix_time", "amt", "_same_low")
    cut = _count_below(cut, ["cc_num", "_when", "_when_part"], "unix_time", "_low", "_same_when")
    cut = cut.join(sizes, ["cc_num", "_when", "_low"]).withColumn("_below", F.col("_same_low") + F.col("_same_when") + F.col("_in_smaller"))
    return quiet.unionByName(cut.select(quiet.columns))


def count_earlier(rows: DataFrame, key: str, counts: dict[str, Column]) -> DataFrame:
    """Add, for each condition in ``counts``, how many earlier rows with the same ``key`` meet it."""
    rows = rows.withColumns({"_day": F.floor(F.col("unix_time") / DAY), **{f"_is_{n}": c.cast("long") for n, c in counts.items()}})
    days_before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "_day").agg(*[F.sum(f"_is_{n}").alias(f"_day_{n}") for n in counts])
    days = days.select(key, "_day", *[F.coalesce(F.sum(f"_day_{n}").over(days_before), F.lit(0)).alias(f"_old_{n}") for n in counts])
    today = Window.partitionBy(key, "_day").orderBy("unix_time").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.join(days, [key, "_day"])
    rows = rows.withColumns({n: F.col(f"_old_{n}") + F.coalesce(F.sum(f"_is_{n}").over(today), F.lit(0)) for n in counts})
    return rows.drop("_day", *[f"_{kind}_{n}" for n in counts for kind in ("is", "old")])


def track_record(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """One row per ``trans_num`` with what the card's and the merchant's earlier rows say about it.

    Rows of one ``trans_num`` are copies.  A row without a time or card has
    nulls throughout and is earlier than no row; one without a merchant has
    nulls in the merchant's columns, one without an amount in
    ``amt_share_below``.
    """
    once = cut_lineage(df.select(*INPUTS).dropDuplicates(["trans_num"]))
    placed = F.col("unix_time").isNotNull() & F.col("cc_num").isNotNull()
    rows = once.where(placed)
    priced = amounts_below(rows.where("amt is not null"), most)
    rows = priced.unionByName(rows.where("amt is null"), allowMissingColumns=True)
    rows = count_earlier(rows, "cc_num", {"card_txns_before": F.lit(1), "_priced": F.col("amt").isNotNull()})
    share = F.when(F.col("_priced") > 0, F.col("_below") / F.col("_priced"))

    known = once.where(placed & F.col("merchant").isNotNull())
    first = known.groupBy("cc_num", "merchant").agg(F.min("unix_time").alias("_first"))
    rows = rows.join(first, ["cc_num", "merchant"], "left").withColumns({"amt_share_below": share, "new_merchant": F.col("unix_time") <= F.col("_first")})
    at_merchant = count_earlier(rows.where("merchant is not null"), "merchant", {
        "merchant_labelled_before": F.col("is_fraud").isNotNull(), "merchant_frauds_before": F.col("is_fraud").eqNullSafe(1),
    })
    out = at_merchant.unionByName(rows.where("merchant is null"), allowMissingColumns=True).unionByName(once.where(~placed), allowMissingColumns=True)
    return out.select("trans_num", *[F.col(name).cast(kind) for name, kind in OUTPUTS.items()])
