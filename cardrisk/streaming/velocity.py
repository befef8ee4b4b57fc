"""Per-card velocity features on a stream, with state kept across micro-batches.

Range windows cannot run on a stream, and a time-window aggregate gives one
row per window rather than one per transaction.  The state instead holds each
card's rows of the trailing 24 hours (time, id, amount in cents, merchant) plus
the newest time ever evicted.  Every micro-batch, a card's new rows are sorted
by ``(unix_time, trans_num)``, merged with the state, and each new row's frames
are read off the merged, sorted arrays with binary searches and prefix sums.
Rows are emitted at once and never revised.

Handing a group to Python costs far more than a card's few rows do, so cards
are dealt over ``GROUPS`` groups that share a call and a state entry.

When each card's rows arrive in ``(unix_time, trans_num)`` order the values
equal the batch features.  A row older than its card's newest retained row
is late: it is still emitted, with values computed from what the state
retains.  State size follows the number of active cards and their last 24
hours of rows; idle cards keep one row.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardrisk.schema import VELOCITY_COLUMNS

HOUR = 3600
DAY = 86400
#: Groups of cards.  A stream's saved state depends on it.
GROUPS = 1024
#: Names what the saved state looks like; progress of another layout can't be continued.
STATE_LAYOUT = f"cards-in-{GROUPS}-groups"

_VELOCITY_FIELDS = [
    T.StructField("txn_count_1h", T.LongType()),
    T.StructField("txn_count_24h", T.LongType()),
    T.StructField("avg_amt_24h", T.DoubleType()),
    T.StructField("spend_24h", T.DoubleType()),
    T.StructField("unique_merchants_24h", T.IntegerType()),
    T.StructField("time_since_last_txn", T.LongType()),
]
STATE_SCHEMA = T.StructType([T.StructField("payload", T.StringType())])


def _cents(amounts: pd.Series) -> np.ndarray:
    values = pd.to_numeric(amounts, errors="coerce").to_numpy(dtype="float64")
    out = np.full(len(values), np.nan)
    ok = ~np.isnan(values)
    out[ok] = np.round(values[ok] * 100.0)
    return out


def card_frames(times: np.ndarray, ids: list, cents: np.ndarray, merchants: list,
                new_mask: np.ndarray, evicted: int | None, short: int, long: int) -> dict[str, list]:
    """Frame features for the rows flagged ``new_mask`` of one card's sorted arrays."""
    n = len(times)
    amt_ok = ~np.isnan(cents)
    pref_sum = np.concatenate([[0], np.cumsum(np.where(amt_ok, cents, 0.0))])
    pref_cnt = np.concatenate([[0], np.cumsum(amt_ok.astype(np.int64))])
    out = {c: [] for c in VELOCITY_COLUMNS}
    # Both ends of the frame only move forward, so each row enters and leaves the count once.
    seen: Counter = Counter()
    first = last = 0
    places = np.nonzero(new_mask)[0]
    at = times[places]
    ends, starts1, starts24 = (times.searchsorted(*a).tolist() for a in ((at, "right"), (at - short, "left"), (at - long, "left")))
    for p, t, hi, lo1, lo24 in zip(places.tolist(), at.tolist(), ends, starts1, starts24):
        count_amt = int(pref_cnt[hi] - pref_cnt[lo24])
        spend = (pref_sum[hi] - pref_sum[lo24]) / 100.0 if count_amt else None
        out["txn_count_1h"].append(hi - lo1)
        out["txn_count_24h"].append(hi - lo24)
        out["spend_24h"].append(spend)
        out["avg_amt_24h"].append(spend / count_amt if count_amt else None)
        seen.update(m for m in merchants[last:hi] if m is not None)
        for m in merchants[first:lo24]:
            if m is not None:
                seen[m] -= 1
                if not seen[m]:
                    del seen[m]
        first, last = lo24, hi
        out["unique_merchants_24h"].append(len(seen))
        if p > 0:
            out["time_since_last_txn"].append(int(t - times[p - 1]))
        else:
            out["time_since_last_txn"].append(int(t - evicted) if evicted is not None else None)
    return out


def _none_if_missing(values) -> list:
    return [None if v is None or v != v else v for v in values]


def _make_state_fn(columns: list[str], card: str, short: int, long: int, lateness: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(batches), ignore_index=True)
        # Rows by column, and the newest evicted time of each card that has one.
        saved = json.loads(state.get[0]) if state.exists else {"k": [], "t": [], "n": [], "c": [], "m": [], "e": []}
        evicted = {k: t for k, t in saved["e"]}
        rows = np.flatnonzero(new["_timed"].to_numpy(dtype=bool))
        timed = new.iloc[rows]
        merged = pd.DataFrame({
            "card": pd.Series(saved["k"] + _none_if_missing(timed[card]), dtype="object"),
            "time": np.concatenate([np.array(saved["t"], "int64"), timed["unix_time"].to_numpy(dtype="int64")]),
            "id": pd.Series(saved["n"] + _none_if_missing(timed["trans_num"]), dtype="object"),
            "cents": np.concatenate([np.array([np.nan if c is None else c for c in saved["c"]], "float64"), _cents(timed["amt"])]),
            "merchant": pd.Series(saved["m"] + _none_if_missing(timed["merchant"]), dtype="object"),
            "row": np.concatenate([np.full(len(saved["t"]), -1), rows]),
        })
        merged["code"] = pd.factorize(merged["card"], use_na_sentinel=False)[0]
        merged["named"] = merged["id"].notna()
        merged["text"] = merged["id"].fillna("")
        merged = merged.sort_values(["code", "time", "named", "text"], ignore_index=True)

        times, cents, row = (merged[c].to_numpy() for c in ("time", "cents", "row"))
        cards, ids, merchants = (_none_if_missing(merged[c]) for c in ("card", "id", "merchant"))
        edges = np.flatnonzero(np.diff(merged["code"].to_numpy(), prepend=-1, append=-1)).tolist()
        keep, feats = np.ones(len(merged), bool), {c: [] for c in VELOCITY_COLUMNS}
        for lo, hi in zip(edges, edges[1:]):
            fresh = row[lo:hi] >= 0
            if not fresh.any():
                continue
            name, own = cards[lo], times[lo:hi]
            found = card_frames(own, ids[lo:hi], cents[lo:hi], merchants[lo:hi], fresh, evicted.get(name), short, long)
            for c in VELOCITY_COLUMNS:
                feats[c] += found[c]
            # The trailing window (plus the lateness allowance) from the newest time stays.
            gone = int(own.searchsorted(int(own[-1]) - long - lateness))
            if gone:
                keep[lo : lo + gone] = False
                evicted[name] = max(int(own[gone - 1]), evicted.get(name, int(own[gone - 1])))

        if len(rows):
            left = np.flatnonzero(keep).tolist()
            state.update((json.dumps({
                "k": [cards[i] for i in left], "t": times[left].tolist(), "n": [ids[i] for i in left],
                "c": _none_if_missing(cents[left].tolist()), "m": [merchants[i] for i in left], "e": list(evicted.items()),
            }),))
        if len(new):
            at = row[row >= 0]
            for field in _VELOCITY_FIELDS:
                kind = "Float64" if isinstance(field.dataType, T.DoubleType) else "Int64"
                new[field.name] = pd.Series(pd.array(_none_if_missing(feats[field.name]), kind), index=at).reindex(new.index)
            yield new[columns + VELOCITY_COLUMNS]

    return step


def stream_card_velocity(stream: DataFrame, card: str = "cc_num", short: int = HOUR, long: int = DAY,
                         lateness: int = 0) -> DataFrame:
    """Add the six velocity columns to typed streaming rows, keyed by card.

    Needs ``unix_time`` (bigint), ``trans_num``, ``amt`` (double) and
    ``merchant``; every input column is passed through.
    """
    import sys

    from cardrisk.session import ship_by_value

    ship_by_value(sys.modules[__name__])
    # Whole numbers stay exact in pandas only without nulls.
    time = F.col("unix_time")
    dealt = stream.withColumns({"_timed": time.isNotNull(), "unix_time": F.coalesce(time, F.lit(0).cast("long"))})
    out_schema = T.StructType(list(dealt.schema.fields) + _VELOCITY_FIELDS)
    fn = _make_state_fn(dealt.columns, card, short, long, lateness)
    group = F.pmod(F.xxhash64(card), F.lit(GROUPS)).alias("_group")
    featured = dealt.select("*", group).groupBy("_group").applyInPandasWithState(
        fn, out_schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return featured.withColumn("unix_time", F.when(F.col("_timed"), time)).drop("_timed")

