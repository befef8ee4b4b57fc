"""DuckDB statements that state what the feature and profiling jobs return.

They run over the lake's tables registered as views under their own names and
are used by the test suite to check the Spark jobs.  ``TYPED`` types the raw
history the same way :func:`cardrisk.operators.features.cast_transactions`
does, with the same strict number patterns.
"""

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_DEC = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INT = "^[+-]?[0-9]+$"


def _num(col: str, pattern: str, sql_type: str) -> str:
    t = _TRIM.format(c=col)
    return f"CASE WHEN regexp_matches({t}, '{pattern}') THEN TRY_CAST({t} AS {sql_type}) END AS {col}"


_TYPED_SELECT = ", ".join(
    _num(c, _DEC, "DOUBLE") if c in ("lat", "long", "amt", "merch_lat", "merch_long")
    else _num(c, _INT, "INTEGER") if c in ("city_pop", "is_fraud")
    else _num(c, _INT, "BIGINT") if c == "unix_time"
    else c
    for c in [
        "ssn", "cc_num", "first", "last", "gender", "street", "city", "state", "zip", "lat", "long",
        "city_pop", "job", "dob", "acct_num", "profile", "trans_num", "trans_date", "trans_time",
        "unix_time", "category", "amt", "is_fraud", "merchant", "merch_lat", "merch_long",
    ]
)

# The history typed as by cast_transactions.
TYPED = f"(SELECT {_TYPED_SELECT} FROM txn_lake)"

CAST_TRANSACTIONS_SQL = f"SELECT * FROM {TYPED}"

# Local event time parsed strictly from the date and time text.
_EVENT_TS = (
    "CASE WHEN regexp_matches(trans_date || ' ' || trans_time, "
    "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
    "THEN try_strptime(trans_date || ' ' || trans_time, '%Y-%m-%d %H:%M:%S') END"
)

CALENDAR_FEATURES_SQL = f"""
SELECT trans_num, ts AS "timestamp", hour(ts) AS hour, dayofweek(ts) + 1 AS day_of_week, month(ts) AS month
FROM (SELECT trans_num, {_EVENT_TS} AS ts FROM txn_lake)
"""

EUCLIDEAN_DISTANCE_SQL = f"""
SELECT trans_num, sqrt(pow(lat - merch_lat, 2) + pow(long - merch_long, 2)) AS distance FROM {TYPED}
"""

HAVERSINE_DISTANCE_SQL = f"""
SELECT trans_num, 2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS haversine_distance
FROM (
  SELECT trans_num, CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END AS a
  FROM (
    SELECT trans_num,
      pow(sin(radians(merch_lat - lat) / 2), 2)
      + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2) AS a0
    FROM {TYPED}
  )
)
"""

CARD_VELOCITY_FEATURES_SQL = f"""
WITH t AS (SELECT trans_num, cc_num, unix_time, amt, merchant FROM {TYPED}),
timed AS (
  SELECT trans_num, cc_num, unix_time,
    count(*) OVER (PARTITION BY cc_num ORDER BY unix_time RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS txn_count_1h,
    count(*) OVER w24 AS txn_count_24h,
    CAST(sum(CAST(amt AS DECIMAL(18, 2))) OVER w24 AS DOUBLE) / nullif(count(amt) OVER w24, 0) AS avg_amt_24h,
    CAST(sum(CAST(amt AS DECIMAL(18, 2))) OVER w24 AS DOUBLE) AS spend_24h,
    CAST(count(DISTINCT merchant) OVER w24 AS INTEGER) AS unique_merchants_24h,
    unix_time - lag(unix_time) OVER (PARTITION BY cc_num ORDER BY unix_time, trans_num) AS time_since_last_txn
  FROM t WHERE unix_time IS NOT NULL
  WINDOW w24 AS (PARTITION BY cc_num ORDER BY unix_time RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
)
SELECT * FROM timed
UNION ALL
SELECT trans_num, cc_num, unix_time, NULL, NULL, NULL, NULL, NULL, NULL FROM t WHERE unix_time IS NULL
"""

TABLE_SUMMARY_SQL = "SELECT count(*) AS n_rows, 26 AS n_columns FROM txn_lake"

LABEL_DISTRIBUTION_SQL = f"""
SELECT is_fraud, n, floor((20000 * n + total) / (2 * total)) / 100.0 AS pct
FROM (SELECT is_fraud, count(*) AS n, sum(count(*)) OVER () AS total FROM {TYPED} GROUP BY is_fraud)
"""

IMBALANCE_RATIO_SQL = f"""
SELECT legit, fraud, CASE WHEN fraud > 0 THEN legit::DOUBLE / fraud END AS ratio
FROM (SELECT count(*) FILTER (WHERE is_fraud = 0) AS legit, count(*) FILTER (WHERE is_fraud = 1) AS fraud FROM {TYPED})
"""

CATEGORY_STATS_SQL = f"""
SELECT category, count(*) AS total_txn, avg(is_fraud::DOUBLE) AS fraud_rate FROM {TYPED} GROUP BY category
"""

TOP_FRAUD_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC NULLS LAST, category) AS INTEGER) AS rank,
       category, total_txn, fraud_rate
FROM ({CATEGORY_STATS_SQL}) WHERE category IS NOT NULL
ORDER BY rank LIMIT 10
"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH r AS (SELECT amt, is_fraud FROM {TYPED} WHERE amt IS NOT NULL AND is_fraud IS NOT NULL),
b AS (SELECT is_fraud, min(amt) AS lo, max(amt) AS hi FROM r GROUP BY is_fraud),
x AS (
  SELECT r.is_fraud, lo, hi,
    CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((amt - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 50) END AS bin
  FROM r JOIN b USING (is_fraud)
)
SELECT is_fraud, bin, lo + (bin - 1) * ((hi - lo) / 50) AS bin_lo, lo + bin * ((hi - lo) / 50) AS bin_hi, count(*) AS n
FROM x GROUP BY is_fraud, bin, lo, hi
"""

FRAUD_RATE_BY_HOUR_WEEKDAY_SQL = f"""
SELECT dayofweek(ts) + 1 AS day_of_week, hour(ts) AS hour, count(*) AS n,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds, avg(is_fraud::DOUBLE) AS fraud_rate
FROM (SELECT {_EVENT_TS} AS ts, is_fraud FROM {TYPED}) WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

AMOUNT_PROFILE_SQL = f"""
SELECT category, n, mean, stdev,
  CASE WHEN stdev IS NOT NULL AND stdev <> 0 AND mean <> 0 THEN mean * mean / (stdev * stdev) END AS shape,
  CASE WHEN stdev IS NOT NULL AND stdev <> 0 AND mean <> 0 THEN stdev * stdev / mean END AS scale
FROM (
  SELECT category, count(*) AS n, avg(amt) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(amt) END AS stdev
  FROM {TYPED} WHERE amt IS NOT NULL GROUP BY category
)
"""

SEGMENT_SHARE_PROFILE_SQL = f"""
WITH base AS (
  SELECT profile, category, {_EVENT_TS} AS ts FROM txn_lake WHERE profile IS NOT NULL
),
stacked AS (
  SELECT profile AS segment, 'category' AS dimension, category AS value FROM base WHERE category IS NOT NULL
  UNION ALL
  SELECT profile, 'weekday', CAST(dayofweek(ts) + 1 AS VARCHAR) FROM base WHERE ts IS NOT NULL
  UNION ALL
  SELECT profile, 'half_day', CASE WHEN hour(ts) < 12 THEN 'AM' ELSE 'PM' END FROM base WHERE ts IS NOT NULL
),
c AS (SELECT segment, dimension, value, count(*) AS n FROM stacked GROUP BY ALL)
SELECT segment, dimension, value, n,
  n / sum(n) OVER (PARTITION BY segment, dimension) AS share,
  sum(n) OVER (PARTITION BY segment, dimension ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    / sum(n) OVER (PARTITION BY segment, dimension) AS cum_share
FROM c
"""

LAKE_PARTITION_COUNTS_SQL = """
SELECT trans_date, count(*) AS rows, count(*) FILTER (WHERE is_fraud = '1') AS frauds,
       count(DISTINCT cc_num) AS cards
FROM txn_lake GROUP BY trans_date
"""

DATE_RANGE_SCAN_SQL = """
SELECT * FROM txn_lake
WHERE trans_date BETWEEN '2025-03-01' AND '2025-03-31'
  AND regexp_matches(trans_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(trans_date, '%Y-%m-%d') IS NOT NULL
"""

STRIP_LABEL_SQL = "SELECT * EXCLUDE (is_fraud) FROM txn_lake"

DEDUPLICATE_TRANSACTIONS_SQL = """
SELECT DISTINCT ON (trans_num) * FROM txn_lake WHERE trans_num IS NOT NULL
UNION ALL
SELECT * FROM txn_lake WHERE trans_num IS NULL
"""

EXCLUDE_FRAUD_DAYS_SQL = f"""
WITH t AS (SELECT l.*, {_num('is_fraud', _INT, 'INTEGER').replace(' AS is_fraud', '')} AS lbl FROM txn_lake l),
days AS (SELECT DISTINCT cc_num, trans_date FROM t WHERE lbl = 1 AND cc_num IS NOT NULL AND trans_date IS NOT NULL)
SELECT * EXCLUDE (lbl) FROM t WHERE lbl = 1
UNION ALL
SELECT * EXCLUDE (lbl) FROM t
WHERE (lbl IS NULL OR lbl <> 1)
  AND NOT EXISTS (SELECT 1 FROM days d WHERE d.cc_num = t.cc_num AND d.trans_date = t.trans_date)
"""

ENRICH_WITH_CUSTOMER_SQL = """
SELECT c.ssn, c.cc_num, c.first, c.last, c.gender, c.street, c.city, c.state, c.zip, c.lat, c.long, c.city_pop,
       c.job, c.dob, c.acct_num, c.profile, t.trans_num, t.trans_date, t.trans_time, t.unix_time, t.category, t.amt,
       t.is_fraud, t.merchant, t.merch_lat, t.merch_long
FROM txn_lake t JOIN (SELECT DISTINCT * FROM card_holders) c ON t.cc_num = c.cc_num
"""

TIME_SPLIT_SQL = f"""
WITH t AS (SELECT trans_num, unix_time FROM {TYPED}),
n AS (SELECT count(*) AS n FROM t),
r AS (
  SELECT row_number() OVER (ORDER BY unix_time ASC NULLS FIRST, trans_num ASC NULLS FIRST) AS row_index, trans_num, unix_time
  FROM t
)
SELECT row_index, trans_num, unix_time,
  CASE WHEN row_index <= floor(n * 0.70::DOUBLE) THEN 'train'
       WHEN row_index <= floor(n * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
FROM r, n
"""

TIME_SERIES_FOLDS_SQL = """
WITH n AS (SELECT count(*) AS n, count(*) // 4 AS t FROM txn_lake)
SELECT CAST(i AS INTEGER) AS fold, n - (3 - i) * t AS train_rows, n - (3 - i) * t + 1 AS val_first,
       n - (3 - i) * t + t AS val_last, t AS val_rows
FROM n, range(0, 3) r(i) WHERE t > 0
"""

SPLIT_SUMMARY_SQL = f"""
WITH s AS ({TIME_SPLIT_SQL}),
l AS (SELECT s.split, t.is_fraud FROM s JOIN (
  SELECT row_number() OVER (ORDER BY unix_time ASC NULLS FIRST, trans_num ASC NULLS FIRST) AS row_index, is_fraud
  FROM {TYPED}) t USING (row_index))
SELECT split, count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       100.0 * count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_pct
FROM l GROUP BY split
"""

RISK_RATE_TABLES_SQL = f"""
SELECT 'category' AS lookup, category AS key_value, avg(is_fraud::DOUBLE) AS fraud_rate, count(*) AS txn_count
FROM {TYPED} WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'merchant', merchant, avg(is_fraud::DOUBLE), count(*) FROM {TYPED} WHERE merchant IS NOT NULL GROUP BY merchant
UNION ALL
SELECT 'state', state, avg(is_fraud::DOUBLE), NULL FROM {TYPED} WHERE state IS NOT NULL GROUP BY state
"""

_SPLIT_ROWS = f"""
(SELECT *, CASE WHEN rn <= floor(n * 0.70::DOUBLE) THEN 'train'
                WHEN rn <= floor(n * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
 FROM (SELECT *, row_number() OVER (ORDER BY unix_time ASC NULLS FIRST, trans_num ASC NULLS FIRST) AS rn,
              count(*) OVER () AS n FROM {TYPED}))
"""

ATTACH_RISK_LOOKUPS_SQL = f"""
WITH s AS {_SPLIT_ROWS},
tr AS (SELECT * FROM s WHERE split = 'train'),
c AS (SELECT category, avg(is_fraud::DOUBLE) AS r, count(*) AS n FROM tr WHERE category IS NOT NULL GROUP BY category),
m AS (SELECT merchant, avg(is_fraud::DOUBLE) AS r, count(*) AS n FROM tr WHERE merchant IS NOT NULL GROUP BY merchant),
st AS (SELECT state, avg(is_fraud::DOUBLE) AS r FROM tr WHERE state IS NOT NULL GROUP BY state)
SELECT s.trans_num, s.split, c.r AS category_fraud_rate, c.n AS category_txn_count,
       m.r AS merchant_fraud_rate, m.n AS merchant_txn_count, st.r AS state_fraud_rate
FROM s LEFT JOIN c ON s.category = c.category LEFT JOIN m ON s.merchant = m.merchant
LEFT JOIN st ON s.state = st.state
"""

ASSIGN_SEGMENT_SQL = """
WITH h AS (
  SELECT cc_num, gender,
    CASE WHEN regexp_matches(dob, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(dob, '%Y-%m-%d')::DATE END AS b,
    CASE WHEN regexp_matches(regexp_replace(city_pop, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(city_pop, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS pop
  FROM card_holders
),
a AS (
  SELECT *, CAST(year(DATE '2025-07-01') - year(b)
    - CASE WHEN (7 < month(b)) OR (7 = month(b) AND 1 < day(b)) THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM h
),
m AS (
  SELECT a.cc_num, r.name, r.priority FROM a JOIN segment_rules r
  ON a.gender = r.gender AND a.age IS NOT NULL AND a.pop IS NOT NULL
  AND r.age_min <= a.age AND (r.age_max < 0 OR a.age < r.age_max)
  AND r.pop_min <= a.pop AND (r.pop_max < 0 OR a.pop < r.pop_max)
)
SELECT a.cc_num, a.age, (SELECT name FROM m WHERE m.cc_num = a.cc_num ORDER BY priority LIMIT 1) AS segment FROM a
"""

SEGMENT_OVERLAPS_SQL = ASSIGN_SEGMENT_SQL.replace(
    "SELECT a.cc_num, a.age, (SELECT name FROM m WHERE m.cc_num = a.cc_num ORDER BY priority LIMIT 1) AS segment FROM a",
    "SELECT cc_num, list(name ORDER BY priority) AS rule_names, CAST(count(*) AS INTEGER) AS n_rules "
    "FROM m GROUP BY cc_num HAVING count(*) >= 2",
)

SEGMENT_SPENDING_PROFILES_SQL = f"""
WITH seg AS ({ASSIGN_SEGMENT_SQL}),
j AS (SELECT s.segment, t.category, t.amt FROM {TYPED} t LEFT JOIN seg s ON t.cc_num = s.cc_num),
g AS (SELECT segment, category, count(*) AS n, avg(amt) AS amt_mean,
        CASE WHEN count(amt) >= 2 THEN stddev_samp(amt) END AS amt_stdev FROM j GROUP BY segment, category)
SELECT segment, category, n, n / sum(n) OVER (PARTITION BY segment) AS share, amt_mean, amt_stdev FROM g
"""

CLASS_WEIGHTS_SQL = f"""
SELECT trans_num, is_fraud, CASE WHEN is_fraud = 1 THEN 5.0 ELSE 1.0 END AS weight FROM {TYPED}
"""

MERGE_LIVE_SHARDS_SQL = """
SELECT file_name, line_no, line FROM shard_lines WHERE file_name <> 'customers.csv' AND line_no > 1
"""

DROP_MALFORMED_LINES_SQL = """
SELECT file_name, line_no, line FROM shard_lines
WHERE file_name <> 'customers.csv' AND line_no > 1 AND line IS NOT NULL
  AND length(line) - length(replace(line, '|', '')) >= 25
"""

_FIELDS = ", ".join(
    f"nullif(parts[{i}], '') AS {c}"
    for i, c in enumerate([
        "ssn", "cc_num", "first", "last", "gender", "street", "city", "state", "zip", "lat", "long",
        "city_pop", "job", "dob", "acct_num", "profile", "trans_num", "trans_date", "trans_time",
        "unix_time", "category", "amt", "is_fraud", "merchant", "merch_lat", "merch_long",
    ], start=1)
)

READ_DELIMITED_SHARDS_SQL = f"""
SELECT file_name, line_no, {_FIELDS}
FROM (SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), '|') AS parts
      FROM shard_lines WHERE file_name <> 'customers.csv' AND line_no > 1)
"""
