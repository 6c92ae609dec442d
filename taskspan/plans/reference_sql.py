"""DuckDB statements stating what the pick jobs return, used to test the Spark jobs.

Each statement reads the tables as views under their own names.  The common
prefix spells out the stamp parser, the cleaning rules, the latest-delivery
merge and the 2020 enrichment; each query then adds its final SELECT.
"""

from __future__ import annotations


def _parse(c: str) -> str:
    """The dotted-stamp parser as a DuckDB expression over text column ``c``."""
    f = f"string_split_regex({c}, '[-.]')"
    n = [f"TRY_CAST(({f})[{i}] AS BIGINT)" for i in range(1, 8)]
    y, mo, d, h, mi, s, us = n
    timed = f"(len({f}) = 7)"
    date_ok = (f"regexp_full_match({c}, '[0-9]+-[0-9]+-[0-9]+-[^-]*') AND {y} BETWEEN 1 AND 9999 "
               f"AND {mo} BETWEEN 1 AND 12 AND {d} >= 1")
    time_ok = (f"regexp_full_match({c}, '[0-9]+-[0-9]+-[0-9]+-[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+') "
               f"AND {h} BETWEEN 0 AND 23 AND {mi} BETWEEN 0 AND 59 AND {s} BETWEEN 0 AND 59 AND {us} BETWEEN 0 AND 999999")
    day_ok = f"{d} <= day(last_day(make_date({y}, {mo}, 1)))"
    micros = f"CASE WHEN {timed} THEN (({h} * 60 + {mi}) * 60 + {s}) * 1000000 + {us} ELSE 0 END"
    stamp = f"CAST(make_date({y}, {mo}, {d}) AS TIMESTAMP) + to_microseconds({micros})"
    return (f"CASE WHEN {date_ok} AND (NOT {timed} OR ({time_ok})) THEN "
            f"CASE WHEN {day_ok} THEN {stamp} END END")


COLS = ("los_pick_id, los_order_id, art_id, to_pick, weight, volume, tour_id, box_position_on_cart, box_type")

PREFIX = f"""
WITH parsed AS (
  SELECT {COLS}, {_parse('pick_start_date')} AS pick_start_date, {_parse('pick_end_date')} AS pick_end_date,
         source_file, exported_at
  FROM pick_log
), latest AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY los_pick_id ORDER BY exported_at DESC, source_file DESC) = 1
), cur AS (
  SELECT *, (epoch_us(pick_end_date) - epoch_us(pick_start_date)) / 1000000.0 AS pick_diff_seconds
  FROM latest
  WHERE pick_start_date >= TIMESTAMP '2001-01-01' AND pick_end_date >= TIMESTAMP '2001-01-01'
    AND epoch_us(pick_end_date) - epoch_us(pick_start_date) BETWEEN 0 AND 86399999999
), y AS (
  SELECT * FROM cur WHERE pick_start_date >= TIMESTAMP '2020-01-01' AND pick_start_date < TIMESTAMP '2021-01-01'
), b1 AS (SELECT * FROM y WHERE los_order_id IS NOT NULL),
oc AS (SELECT los_order_id AS k, count(*) AS n FROM b1 GROUP BY 1),
b2 AS (SELECT * FROM b1 WHERE art_id IS NOT NULL),
ac AS (SELECT art_id AS k, count(*) AS n FROM b2 GROUP BY 1),
b3 AS (SELECT * FROM b2 WHERE tour_id IS NOT NULL),
tc AS (SELECT tour_id AS k, count(*) AS n FROM b3 GROUP BY 1),
enr AS (
  SELECT b3.los_pick_id,
         CASE WHEN oc.n = 1 THEN -1 ELSE b3.los_order_id END AS los_order_id,
         CASE WHEN ac.n <= 50 THEN -1 ELSE b3.art_id END AS art_id,
         b3.to_pick, b3.weight, b3.volume,
         CASE WHEN tc.n <= 2 THEN -1 ELSE b3.tour_id END AS tour_id,
         b3.box_position_on_cart, b3.box_type, b3.pick_start_date, b3.pick_end_date, b3.pick_diff_seconds,
         oc.n AS pick_amount_in_order, ac.n AS art_amount, tc.n AS tour_amount,
         round_even(b3.volume * b3.weight, 0) AS volume_weight_product
  FROM b3 JOIN oc ON b3.los_order_id = oc.k JOIN ac ON b3.art_id = ac.k JOIN tc ON b3.tour_id = tc.k
)
"""

MEDIAN_SECONDS_BY_BOX_TYPE = PREFIX + """
, g AS (SELECT box_type, count(*) AS n_picks, median(pick_diff_seconds) AS median_seconds
        FROM enr WHERE box_type IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY box_type) AS rk, count(*) OVER () AS cnt FROM g),
k AS (SELECT * FROM r WHERE cnt <= 20 OR rk <= 10 OR rk > cnt - 10)
SELECT box_type, n_picks, median_seconds FROM k
QUALIFY row_number() OVER (PARTITION BY median_seconds ORDER BY box_type) = 1
"""

MASKED_ID_COUNTS = PREFIX + """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE los_order_id = -1) AS masked_orders,
       count(*) FILTER (WHERE art_id = -1) AS masked_articles, count(*) FILTER (WHERE tour_id = -1) AS masked_tours
FROM enr
"""

DESCRIBE_DURATION = PREFIX + """
SELECT count(pick_diff_seconds) AS count, avg(pick_diff_seconds) AS mean, stddev_samp(pick_diff_seconds) AS std,
       min(pick_diff_seconds) AS min, quantile_cont(pick_diff_seconds, 0.25) AS q25,
       quantile_cont(pick_diff_seconds, 0.5) AS q50, quantile_cont(pick_diff_seconds, 0.75) AS q75,
       max(pick_diff_seconds) AS max
FROM enr
"""

CATEGORY_SHARES = PREFIX + """
, c AS (SELECT box_type AS category, count(*) AS n FROM enr WHERE box_type IS NOT NULL GROUP BY 1)
SELECT category, n, 100.0 * n / sum(n) OVER () AS percent, CAST(sum(n) OVER () AS BIGINT) AS total,
       CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank
FROM c
"""

WHOLE_SECOND_COUNTS = PREFIX + """
, c AS (SELECT CAST(trunc(pick_diff_seconds) AS BIGINT) AS whole_seconds, count(*) AS n_picks FROM enr GROUP BY 1)
SELECT whole_seconds, n_picks, CAST(row_number() OVER (ORDER BY n_picks DESC, whole_seconds) AS INTEGER) AS rank FROM c
"""

DAILY_PICK_KPIS = PREFIX + """
SELECT CAST(pick_start_date AS DATE) AS day, count(*) AS n_picks, count(DISTINCT los_order_id) AS n_orders,
       count(DISTINCT tour_id) AS n_tours, avg(pick_diff_seconds) AS mean_seconds,
       median(pick_diff_seconds) AS median_seconds, quantile_cont(pick_diff_seconds, 0.9) AS p90_seconds,
       100.0 * count(*) FILTER (WHERE pick_diff_seconds > 60) / count(*) AS share_over_60
FROM cur GROUP BY 1
"""

HOURLY_THROUGHPUT_BY_BOX_TYPE = PREFIX + """
SELECT CAST(hour(pick_start_date) AS INTEGER) AS hour, box_type, count(*) AS n_picks,
       median(pick_diff_seconds) AS median_seconds
FROM cur WHERE box_type IS NOT NULL GROUP BY 1, 2
"""

DATA_QUALITY_BY_FILE = f"""
WITH p AS (
  SELECT source_file, pick_start_date AS s_txt, pick_end_date AS e_txt,
         {_parse('pick_start_date')} AS s, {_parse('pick_end_date')} AS e
  FROM pick_log
), q AS (
  SELECT *, s IS NOT NULL AND e IS NOT NULL AND (s < TIMESTAMP '2001-01-01' OR e < TIMESTAMP '2001-01-01') AS old,
         s >= TIMESTAMP '2001-01-01' AND e >= TIMESTAMP '2001-01-01' AS recent,
         epoch_us(e) - epoch_us(s) AS d
  FROM p
)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE s_txt IS NULL) AS null_start,
       count(*) FILTER (WHERE s_txt IS NOT NULL AND s IS NULL) AS bad_start,
       count(*) FILTER (WHERE e_txt IS NULL) AS null_end,
       count(*) FILTER (WHERE e_txt IS NOT NULL AND e IS NULL) AS bad_end,
       count(*) FILTER (WHERE old) AS old_year,
       count(*) FILTER (WHERE recent AND d < 0) AS negative_duration,
       count(*) FILTER (WHERE recent AND d >= 86400000000) AS day_or_longer,
       count(*) FILTER (WHERE recent AND d BETWEEN 0 AND 86399999999) AS kept
FROM q GROUP BY 1
"""

_PAIRS = """
, fl AS (
  SELECT * FROM pick_forecasts
  QUALIFY row_number() OVER (PARTITION BY los_pick_id, model_version ORDER BY created_at DESC, forecast_id DESC) = 1
), pairs AS (
  SELECT fl.model_version, cur.pick_diff_seconds AS t, fl.predicted_seconds AS p, cur.box_type
  FROM fl JOIN cur ON fl.los_pick_id = cur.los_pick_id
  WHERE fl.predicted_seconds IS NOT NULL AND NOT isnan(fl.predicted_seconds)
)
"""

BANDED_ACCURACY_MACRO = PREFIX + _PAIRS + """
, c AS (
  SELECT model_version,
         count(*) FILTER (WHERE t <= 10) AS low_n, count(*) FILTER (WHERE t <= 10 AND abs(t - p) < 1) AS low_h,
         count(*) FILTER (WHERE t > 10 AND p <= 20) AS mid_n,
         count(*) FILTER (WHERE t > 10 AND p <= 20 AND abs(t - p) <= 3) AS mid_h,
         count(*) FILTER (WHERE t > 20) AS high_n, count(*) FILTER (WHERE t > 20 AND abs(t - p) < 0.15 * t) AS high_h
  FROM pairs GROUP BY 1
)
SELECT model_version, low_n, 100.0 * low_h / nullif(low_n, 0) AS low_rate, mid_n AS middle_n,
       100.0 * mid_h / nullif(mid_n, 0) AS middle_rate, high_n, 100.0 * high_h / nullif(high_n, 0) AS high_rate,
       (100.0 * low_h / nullif(low_n, 0) + 100.0 * mid_h / nullif(mid_n, 0) + 100.0 * high_h / nullif(high_n, 0)) / 3
         AS accuracy
FROM c
"""

BANDED_ACCURACY_POOLED = PREFIX + _PAIRS + """
, c AS (
  SELECT model_version,
         count(*) FILTER (WHERE t <= 10) + count(*) FILTER (WHERE t > 10 AND p <= 20) + count(*) FILTER (WHERE t > 20)
           AS memberships,
         count(*) FILTER (WHERE t <= 10 AND abs(t - p) < 1) + count(*) FILTER (WHERE t > 10 AND p <= 20 AND abs(t - p) <= 2)
           + count(*) FILTER (WHERE t > 20 AND abs(t - p) < 0.15 * t) AS hits
  FROM pairs GROUP BY 1
)
SELECT model_version, memberships, hits, 100.0 * hits / nullif(memberships, 0) AS accuracy FROM c
"""

RELATIVE_ACCURACY = PREFIX + _PAIRS + """
SELECT model_version, count(*) AS n_pairs,
       100.0 * count(*) FILTER (WHERE p >= t * (1 - 1.0) AND p <= t * (1 + 1.0)) / count(*) AS accuracy
FROM pairs GROUP BY 1
"""

ABSOLUTE_ACCURACY = PREFIX + _PAIRS + """
SELECT model_version, count(*) AS n_pairs, 100.0 * count(*) FILTER (WHERE abs(t - p) < 0.1) / count(*) AS accuracy
FROM pairs GROUP BY 1
"""

MAPE = PREFIX + _PAIRS + """
SELECT model_version, count(*) FILTER (WHERE t <> 0) AS n_pairs, count(*) FILTER (WHERE t = 0) AS n_zero_truth,
       100.0 * avg(abs((t - p) / t)) FILTER (WHERE t <> 0) AS mape
FROM pairs GROUP BY 1
"""

MEDAPE = PREFIX + _PAIRS + """
SELECT model_version, count(*) FILTER (WHERE t <> 0) AS n_pairs, count(*) FILTER (WHERE t = 0) AS n_zero_truth,
       100.0 * median(abs((t - p) / t)) FILTER (WHERE t <> 0) AS medape
FROM pairs GROUP BY 1
"""

QUERIES = {
    "median_seconds_by_box_type": MEDIAN_SECONDS_BY_BOX_TYPE,
    "masked_id_counts": MASKED_ID_COUNTS,
    "describe_duration": DESCRIBE_DURATION,
    "category_shares": CATEGORY_SHARES,
    "whole_second_counts": WHOLE_SECOND_COUNTS,
    "daily_pick_kpis": DAILY_PICK_KPIS,
    "hourly_throughput_by_box_type": HOURLY_THROUGHPUT_BY_BOX_TYPE,
    "data_quality_by_file": DATA_QUALITY_BY_FILE,
}

MONTHLY_DURATION_BY_BOX_TYPE = PREFIX + """
SELECT CAST(date_trunc('month', pick_start_date) AS DATE) AS month, box_type, count(*) AS n_picks,
       avg(pick_diff_seconds) AS mean_seconds, median(pick_diff_seconds) AS median_seconds
FROM cur WHERE box_type IS NOT NULL GROUP BY 1, 2
"""

DISTINCT_PICK_DATES = PREFIX + """
, d AS (SELECT CAST(pick_start_date AS DATE) AS day, count(*) AS n_picks FROM enr GROUP BY 1)
SELECT day, CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS day_index, n_picks FROM d
"""

DURATION_DENSITY_BY_DAY = PREFIX + """
SELECT CAST(pick_start_date AS DATE) AS day, CAST(floor(pick_diff_seconds / 10.0) AS BIGINT) AS band,
       CAST(floor(pick_diff_seconds / 10.0) AS BIGINT) * 10.0 AS band_lo, count(*) AS n_picks
FROM enr GROUP BY 1, 2
"""

TOUR_SUMMARY = PREFIX + """
, t AS (SELECT tour_id, count(*) AS n_picks, count(DISTINCT los_order_id) AS n_orders, min(pick_start_date) AS first_start,
               max(pick_end_date) AS last_end, sum(pick_diff_seconds) AS busy_seconds
        FROM cur WHERE tour_id IS NOT NULL GROUP BY 1)
SELECT tour_id, n_picks, n_orders, first_start, last_end,
       (epoch_us(last_end) - epoch_us(first_start)) / 1000000.0 AS span_seconds, busy_seconds,
       busy_seconds / nullif((epoch_us(last_end) - epoch_us(first_start)) / 1000000.0, 0) AS busy_share
FROM t
"""

ORDER_SUMMARY = PREFIX + """
SELECT los_order_id, count(*) AS n_picks, count(DISTINCT art_id) AS n_articles, sum(to_pick) AS total_quantity,
       sum(weight * to_pick) AS total_weight, min(pick_start_date) AS first_start, max(pick_end_date) AS last_end,
       sum(pick_diff_seconds) AS busy_seconds
FROM cur WHERE los_order_id IS NOT NULL GROUP BY 1
"""

SLOWEST_PICKS = PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY pick_diff_seconds DESC, los_pick_id) AS INTEGER) AS rank, los_pick_id,
       pick_diff_seconds, box_type, to_pick, tour_id, pick_start_date
FROM enr QUALIFY rank <= 100
"""

SEGMENT_CATEGORY_SHARES = PREFIX + """
, c AS (SELECT box_position_on_cart AS segment, box_type AS category, count(*) AS n FROM enr
        WHERE box_type IS NOT NULL AND box_position_on_cart IS NOT NULL GROUP BY 1, 2)
SELECT segment, category, n, CAST(sum(n) OVER (PARTITION BY segment) AS BIGINT) AS segment_total,
       100.0 * n / sum(n) OVER (PARTITION BY segment) AS percent,
       CAST(row_number() OVER (PARTITION BY segment ORDER BY n DESC, category) AS INTEGER) AS rank
FROM c
"""

ARTICLE_DURATION_PROFILE = PREFIX + """
SELECT art_id, count(*) AS n_picks, median(pick_diff_seconds) AS median_seconds,
       quantile_cont(pick_diff_seconds, 0.9) AS p90_seconds, avg(to_pick) AS mean_to_pick
FROM y WHERE art_id IS NOT NULL GROUP BY 1 HAVING count(*) > 50
"""

FORECAST_ERROR_BY_BOX_TYPE = PREFIX + _PAIRS + """
SELECT model_version, box_type, count(*) AS n_pairs, 100.0 * avg(abs((t - p) / t)) AS mape,
       100.0 * median(abs((t - p) / t)) AS medape, avg(p - t) AS bias
FROM pairs WHERE t <> 0 AND box_type IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_DELIVERY_REPORT = """
SELECT los_pick_id, count(*) AS deliveries,
       count(DISTINCT (los_order_id, art_id, to_pick, weight, volume, tour_id, box_position_on_cart, box_type,
                       pick_start_date, pick_end_date, unnamed_11, source_file, exported_at)) AS distinct_rows,
       count(DISTINCT source_file) AS files, min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM pick_log GROUP BY 1 HAVING count(*) > 1
"""

DURATION_BUCKET_COUNTS = PREFIX + """
, m AS (SELECT floor(max(pick_diff_seconds) / 10) * 10 AS top FROM enr),
e AS (SELECT unnest([0.0, 2.0, 3.0, 4.0, 6.0, 9.0, 13.0, 20.0, 60.0, 600.0]) AS hi
      UNION ALL SELECT top FROM m WHERE top > 600),
b AS (SELECT CAST(row_number() OVER (ORDER BY hi) - 1 AS INTEGER) AS bucket, lag(hi) OVER (ORDER BY hi) AS lo, hi FROM e)
SELECT b.bucket, b.lo, b.hi, count(enr.pick_diff_seconds) AS n_picks
FROM b LEFT JOIN enr ON enr.pick_diff_seconds > b.lo AND enr.pick_diff_seconds <= b.hi
WHERE b.bucket >= 1 GROUP BY 1, 2, 3
"""

HISTOGRAM_EQUAL_BINS = PREFIX + """
, r AS (SELECT CASE WHEN min(pick_diff_seconds) = max(pick_diff_seconds) THEN min(pick_diff_seconds) - 0.5
                    ELSE min(pick_diff_seconds) END AS lo,
               CASE WHEN min(pick_diff_seconds) = max(pick_diff_seconds) THEN max(pick_diff_seconds) + 0.5
                    ELSE max(pick_diff_seconds) END AS hi
        FROM enr HAVING count(pick_diff_seconds) > 0),
s AS (SELECT lo, hi, (hi - lo) / 10.0 AS s FROM r),
bins AS (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS bin, lo, s FROM s),
c AS (SELECT CAST(least(10, floor((pick_diff_seconds - s.lo) / s.s) + 1) AS INTEGER) AS bin, count(*) AS n
      FROM enr, s WHERE pick_diff_seconds IS NOT NULL GROUP BY 1)
SELECT bins.bin, bins.lo + (bins.bin - 1) * bins.s AS bin_lo, bins.lo + bins.bin * bins.s AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM bins LEFT JOIN c ON bins.bin = c.bin
"""

QUERIES.update({
    "monthly_duration_by_box_type": MONTHLY_DURATION_BY_BOX_TYPE,
    "distinct_pick_dates": DISTINCT_PICK_DATES,
    "duration_density_by_day": DURATION_DENSITY_BY_DAY,
    "tour_summary": TOUR_SUMMARY,
    "order_summary": ORDER_SUMMARY,
    "slowest_picks": SLOWEST_PICKS,
    "segment_category_shares": SEGMENT_CATEGORY_SHARES,
    "article_duration_profile": ARTICLE_DURATION_PROFILE,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
    "duration_bucket_counts": DURATION_BUCKET_COUNTS,
    "histogram_equal_bins": HISTOGRAM_EQUAL_BINS,
})

_CLEAN_COLS = """los_pick_id, los_order_id, art_id, to_pick, weight, volume, tour_id, box_position_on_cart, box_type,
       pick_start_date, pick_end_date,
       to_microseconds(epoch_us(pick_end_date) - epoch_us(pick_start_date)) AS pick_diff,
       (epoch_us(pick_end_date) - epoch_us(pick_start_date)) % 1000000 AS pick_diff_microseconds,
       pick_diff_seconds, source_file, exported_at"""

INGEST_PICK_LOG = f"""
WITH parsed AS (
  SELECT {COLS}, {_parse('pick_start_date')} AS pick_start_date, {_parse('pick_end_date')} AS pick_end_date,
         source_file, exported_at
  FROM pick_log
), cur AS (
  SELECT *, (epoch_us(pick_end_date) - epoch_us(pick_start_date)) / 1000000.0 AS pick_diff_seconds
  FROM parsed
  WHERE pick_start_date >= TIMESTAMP '2001-01-01' AND pick_end_date >= TIMESTAMP '2001-01-01'
    AND epoch_us(pick_end_date) - epoch_us(pick_start_date) BETWEEN 0 AND 86399999999
)
SELECT {_CLEAN_COLS} FROM cur
"""

UPSERT_REEXPORTED_PICKS = PREFIX + f"SELECT {_CLEAN_COLS} FROM cur"

PARTITIONED_CLEAN_TABLE = PREFIX + f"""
SELECT {_CLEAN_COLS}, CAST(year(pick_start_date) AS INTEGER) AS start_year,
       CAST(month(pick_start_date) AS INTEGER) AS start_month
FROM cur
"""

ENRICH_PICKS_2020 = PREFIX + """
SELECT enr.los_pick_id, enr.los_order_id, enr.art_id, enr.to_pick, enr.weight, enr.volume, enr.tour_id,
       enr.box_position_on_cart, enr.box_type, enr.pick_start_date, enr.pick_end_date,
       to_microseconds(epoch_us(enr.pick_end_date) - epoch_us(enr.pick_start_date)) AS pick_diff,
       (epoch_us(enr.pick_end_date) - epoch_us(enr.pick_start_date)) % 1000000 AS pick_diff_microseconds,
       enr.pick_diff_seconds, enr.pick_amount_in_order, enr.art_amount, enr.tour_amount, enr.volume_weight_product,
       cur.source_file, cur.exported_at
FROM enr JOIN cur ON enr.los_pick_id = cur.los_pick_id
"""

NOTEBOOK_ROUNDED_FEATURES = PREFIX + """
SELECT los_pick_id, round_even(volume, 0) AS volume, round_even(weight, 0) AS weight,
       round_even(round_even(volume, 0) * round_even(weight, 0), 0) AS volume_weight_product
FROM enr
"""

HISTOGRAM_EDGES = PREFIX + """
, r AS (SELECT min(pick_diff_seconds) AS lo, max(pick_diff_seconds) AS hi FROM enr HAVING count(pick_diff_seconds) > 0)
SELECT CAST(i AS INTEGER) AS i, lo + i * 1.0 AS edge
FROM r, (SELECT unnest(range(0, CAST(floor((SELECT hi - lo FROM r) / 1.0) AS BIGINT) + 2)) AS i)
"""

HISTOGRAM_FIXED_WIDTH = PREFIX + """
, r AS (SELECT min(pick_diff_seconds) AS lo, max(pick_diff_seconds) AS hi FROM enr HAVING count(pick_diff_seconds) > 0),
bins AS (SELECT CAST(unnest(range(0, CAST(floor((SELECT hi - lo FROM r) / 1.0) AS BIGINT) + 1)) AS INTEGER) AS bin),
c AS (SELECT CAST(floor((pick_diff_seconds - r.lo) / 1.0) AS INTEGER) AS bin, count(*) AS n FROM enr, r
      WHERE pick_diff_seconds IS NOT NULL GROUP BY 1)
SELECT bins.bin, r.lo + bins.bin * 1.0 AS lo, r.lo + (bins.bin + 1) * 1.0 AS hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM bins CROSS JOIN r LEFT JOIN c ON bins.bin = c.bin
"""

LATEST_FORECASTS = """
SELECT los_pick_id, model_version, forecast_id, predicted_seconds, created_at FROM pick_forecasts
QUALIFY row_number() OVER (PARTITION BY los_pick_id, model_version ORDER BY created_at DESC, forecast_id DESC) = 1
"""

LATE_DELIVERIES_BY_MONTH = f"""
WITH p AS (SELECT los_pick_id, exported_at, {_parse('pick_start_date')} AS s FROM pick_log),
rep AS (SELECT los_pick_id FROM pick_log GROUP BY 1 HAVING count(*) > 1),
q AS (SELECT p.*, (epoch_us(exported_at) - epoch_us(s)) / 3600000000.0 AS lag_hours,
             rep.los_pick_id IS NOT NULL AS repeated
      FROM p LEFT JOIN rep ON p.los_pick_id = rep.los_pick_id WHERE s >= TIMESTAMP '2001-01-01')
SELECT CAST(date_trunc('month', s) AS DATE) AS month, count(*) AS n_rows, count(*) FILTER (WHERE lag_hours > 48) AS n_late,
       max(lag_hours) AS max_lag_hours, count(*) FILTER (WHERE repeated) AS n_redelivered
FROM q GROUP BY 1
"""

PICK_SEQUENCE_IN_ORDER = PREFIX + """
SELECT los_pick_id, los_order_id,
       CASE WHEN los_order_id = -1 THEN -1
            ELSE row_number() OVER (PARTITION BY los_order_id ORDER BY pick_start_date, los_pick_id) END
         AS pick_id_serial_number
FROM enr
"""

TOP_FREQUENT_IDS = PREFIX + """
, ta AS (SELECT art_id FROM (SELECT art_id, min(art_amount) AS s FROM enr GROUP BY 1) ORDER BY s DESC, art_id LIMIT 100),
tt AS (SELECT tour_id FROM (SELECT tour_id, min(tour_amount) AS s FROM enr GROUP BY 1) ORDER BY s DESC, tour_id LIMIT 100)
SELECT los_pick_id, CASE WHEN art_id IN (SELECT art_id FROM ta) THEN art_id ELSE -1 END AS top_art_id,
       CASE WHEN tour_id IN (SELECT tour_id FROM tt) THEN tour_id ELSE -1 END AS top_tour_id
FROM enr
"""

CHRONOLOGICAL_SPLIT = PREFIX + """
, d AS (SELECT DISTINCT CAST(pick_start_date AS DATE) AS day FROM enr),
r AS (SELECT day, row_number() OVER (ORDER BY day) AS idx, count(*) OVER () AS n FROM d)
SELECT enr.los_pick_id, r.day,
       CASE WHEN r.idx <= CAST(floor(floor(CAST(r.n AS DOUBLE) * 0.5) * 0.5) AS BIGINT) THEN 'train' ELSE 'test' END AS split
FROM enr JOIN r ON CAST(enr.pick_start_date AS DATE) = r.day
"""

GROUP_MEDIAN_HEAD_TAIL = PREFIX + """
, v AS (
  SELECT 'to_pick' AS group_column, CAST(to_pick AS DOUBLE) AS group_value, pick_diff_seconds AS t FROM enr
  UNION ALL SELECT 'tour_id', CAST(tour_id AS DOUBLE), pick_diff_seconds FROM enr
  UNION ALL SELECT 'volume', round_even(volume, 0), pick_diff_seconds FROM enr
  UNION ALL SELECT 'weight', round_even(weight, 0), pick_diff_seconds FROM enr
  UNION ALL SELECT 'volume_weight_product', volume_weight_product, pick_diff_seconds FROM enr
  UNION ALL SELECT 'box_position_on_cart', box_position_on_cart, pick_diff_seconds FROM enr
), g AS (SELECT group_column, group_value, count(*) AS n_picks, median(t) AS median_seconds
         FROM v WHERE group_value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY group_column ORDER BY group_value) AS rk,
             count(*) OVER (PARTITION BY group_column) AS cnt FROM g),
k AS (SELECT * FROM r WHERE cnt <= 20 OR rk <= 10 OR rk > cnt - 10)
SELECT group_column, group_value, n_picks, median_seconds FROM k
QUALIFY row_number() OVER (PARTITION BY group_column, median_seconds ORDER BY group_value) = 1
"""

_CORR = PREFIX + """
, lv AS (SELECT DISTINCT box_type AS level FROM enr WHERE box_type IS NOT NULL),
f AS (
  SELECT 'to_pick' AS feature, corr(to_pick, pick_diff_seconds) AS c FROM enr
  UNION ALL SELECT 'weight', corr(weight, pick_diff_seconds) FROM enr
  UNION ALL SELECT 'volume', corr(volume, pick_diff_seconds) FROM enr
  UNION ALL SELECT 'tour_id', corr(CAST(tour_id AS DOUBLE), pick_diff_seconds) FROM enr
  UNION ALL SELECT 'art_id', corr(CAST(art_id AS DOUBLE), pick_diff_seconds) FROM enr
  UNION ALL SELECT 'box_position_on_cart', corr(box_position_on_cart, pick_diff_seconds) FROM enr
  UNION ALL SELECT 'pick_diff_seconds', CASE WHEN count(pick_diff_seconds) >= 2 AND stddev_pop(pick_diff_seconds) > 0 THEN 1.0 END FROM enr
  UNION ALL SELECT 'box_type_' || lv.level,
                   corr(CASE WHEN enr.box_type IS NOT DISTINCT FROM lv.level THEN 1.0 ELSE 0.0 END, enr.pick_diff_seconds)
            FROM lv, enr GROUP BY lv.level
), g AS (SELECT feature, CASE WHEN isnan(c) THEN NULL ELSE {value} END AS corr FROM f)
SELECT feature, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, feature) AS INTEGER) AS rank FROM g
"""

TARGET_CORR_ABS = _CORR.replace("{value}", "abs(c)")
TARGET_CORR_SIGNED = _CORR.replace("{value}", "c")

QUERIES.update({
    "ingest_pick_log": INGEST_PICK_LOG,
    "upsert_reexported_picks": UPSERT_REEXPORTED_PICKS,
    "clean_csv_roundtrip": UPSERT_REEXPORTED_PICKS,
    "partitioned_clean_table": PARTITIONED_CLEAN_TABLE,
    "enrich_picks_2020": ENRICH_PICKS_2020,
    "notebook_rounded_features": NOTEBOOK_ROUNDED_FEATURES,
    "histogram_edges": HISTOGRAM_EDGES,
    "histogram_fixed_width": HISTOGRAM_FIXED_WIDTH,
    "late_deliveries_by_month": LATE_DELIVERIES_BY_MONTH,
    "pick_sequence_in_order": PICK_SEQUENCE_IN_ORDER,
    "top_frequent_ids": TOP_FREQUENT_IDS,
    "chronological_split": CHRONOLOGICAL_SPLIT,
    "group_median_head_tail": GROUP_MEDIAN_HEAD_TAIL,
    "target_corr_abs": TARGET_CORR_ABS,
    "target_corr_signed": TARGET_CORR_SIGNED,
})
