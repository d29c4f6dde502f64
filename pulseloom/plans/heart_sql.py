"""The heartbeat queries in plain SQL."""

from pulseloom.plans.common_sql import UTC_TS
from pulseloom.plans.energy_sql import buckets

CHECKED_BEATS = "checked AS (SELECT *, if(rr_ms BETWEEN 300 AND 2000, rr_ms, NULL) AS good FROM rri_points)"

HEART_RATE_VARIABILITY = f"""
WITH {CHECKED_BEATS},
paired AS (
    SELECT *, make_timestamp((epoch_us(ts) // 300000000 + 1) * 300000000) AS bucket_end,
        if(bucket_end = lag(bucket_end) OVER w AND ts_ns - lag(ts_ns) OVER w < 3000000000,
            good - lag(good) OVER w, NULL) AS step
    FROM checked WINDOW w AS (PARTITION BY user_id, device_address ORDER BY ts_ns)
)
SELECT user_id, bucket_end, count(*) AS n_beats, 60000 / avg(good) AS heart_rate, stddev_samp(good) AS sdnn,
    count(step) AS n_pairs, sqrt(avg(step * step)) AS rmssd
FROM paired WHERE good IS NOT NULL GROUP BY ALL
"""

RRI_INTERPOLATED = f"""
WITH {CHECKED_BEATS},
kept AS (FROM checked WHERE good IS NOT NULL)
SELECT p.user_id, p.device_address, p.ts_ns,
    CASE WHEN p.good IS NOT NULL THEN p.good
        WHEN p.ts_ns - a.ts_ns < 3000000000 AND b.ts_ns - p.ts_ns < 3000000000
        THEN a.good + (b.good - a.good) * (p.ts_ns - a.ts_ns) / (b.ts_ns - a.ts_ns) END AS clean_rr_ms,
    CASE WHEN p.good IS NOT NULL THEN 'kept' WHEN clean_rr_ms IS NULL THEN 'missing' ELSE 'interpolated' END AS outcome
FROM checked p
ASOF LEFT JOIN kept a ON p.user_id = a.user_id AND p.device_address = a.device_address AND p.ts_ns > a.ts_ns
ASOF LEFT JOIN kept b ON p.user_id = b.user_id AND p.device_address = b.device_address AND p.ts_ns < b.ts_ns
"""

ENERGY_WITH_HEART_RATE = f"""
SELECT e.user_id, bucket_end, energy, count(rr_ms) AS n_beats, 60000 / avg(rr_ms) AS heart_rate
FROM {buckets()} e
LEFT JOIN (FROM rri_points WHERE rr_ms BETWEEN 300 AND 2000) b
    ON b.user_id = e.user_id AND epoch_us(ts) // 5000000 + 1 = epoch_us(bucket_end) // 5000000
GROUP BY ALL
"""

HEART_RATE_MODEL = f"""
WITH examples AS (SELECT *, ln(1 + energy) AS x FROM ({ENERGY_WITH_HEART_RATE}) WHERE heart_rate IS NOT NULL),
fits AS (
    SELECT user_id, regr_intercept(heart_rate, x) AS intercept, regr_slope(heart_rate, x) AS slope
    FROM examples GROUP BY ALL HAVING count(*) >= 3 AND max(energy) - min(energy) > 0.000001
)
SELECT user_id, count(*) AS n_examples, intercept, slope, sqrt(avg((heart_rate - intercept - slope * x) ** 2)) AS rmse,
    count(*) FILTER (heart_rate - intercept - slope * x > 10) AS n_high
FROM examples JOIN fits USING (user_id) GROUP BY user_id, intercept, slope
"""

PERSONAL_RR_LIMITS = """
WITH RECURSIVE clipped AS (
    SELECT user_id, count(*) AS n_start, 0 AS n_rounds, list(rr_ms) AS kept
    FROM rri_points WHERE rr_ms BETWEEN 300 AND 2000 GROUP BY user_id
    UNION ALL
    SELECT user_id, n_start, n_rounds + 1, remaining
    FROM (
        SELECT *, [rr FOR rr IN kept IF abs(rr - mean) <= 3 * deviation] AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM clipped))
    WHERE len(remaining) BETWEEN 1 AND len(kept) - 1
)
SELECT user_id, n_start, len(kept) AS n_kept, n_rounds, list_avg(kept) AS mean_rr_ms,
    mean_rr_ms - 3 * list_stddev_pop(kept) AS low_ms, mean_rr_ms + 3 * list_stddev_pop(kept) AS high_ms
FROM clipped QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY user_id)
"""

STREAM_RRI_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER w >= 3000000, true) AS starts
    FROM rri_points WHERE rr_ms IS NOT NULL WINDOW w AS (PARTITION BY user_id, device_address ORDER BY ts_ns)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id, device_address ORDER BY ts_ns) AS session FROM marked
)
SELECT user_id, device_address, min({UTC_TS}) AS start_ts, max({UTC_TS}) AS end_ts, count(*) AS n_beats,
    avg(rr_ms) AS mean_rr_ms
FROM numbered GROUP BY user_id, device_address, session
"""

HEART_RATE_SPECTRUM = f"""
WITH beats AS (
    SELECT user_id, device_address, ts_ns, rr_ms, time_bucket(INTERVAL 5 MINUTE, {UTC_TS}) AS bucket,
        rr_ms - avg(rr_ms) OVER (PARTITION BY user_id, device_address, bucket) AS y
    FROM rri_points WHERE rr_ms BETWEEN 300 AND 2000
),
angles AS (SELECT *, 2 * pi() * k * (ts_ns - epoch_ns(bucket)) / 300e9 AS angle FROM beats, range(12, 120) t(k)),
-- Turned by this phase, the cosine and the sine are orthogonal and can be fitted one by one.
turned AS (
    SELECT *, angle - atan2(sum(sin(2 * angle)) OVER w, sum(cos(2 * angle)) OVER w) / 2 AS a
    FROM angles WINDOW w AS (PARTITION BY user_id, device_address, bucket, k)
),
powers AS (
    SELECT user_id, device_address, bucket, k, count(*) AS n_beats, (max(ts_ns) - min(ts_ns)) / 1e9 AS span_s,
        sum(y * cos(a)) ^ 2 / sum(cos(a) ^ 2)
            + if(avg(sin(a) ^ 2) > 1e-13, sum(y * sin(a)) ^ 2 / sum(sin(a) ^ 2), 0) AS explained
    FROM turned GROUP BY 1, 2, 3, 4 HAVING n_beats >= 30 AND span_s >= 60 AND min(rr_ms) < max(rr_ms)
)
SELECT user_id, device_address, bucket + INTERVAL 5 MINUTE AS bucket_end, n_beats, span_s,
    sum(explained) FILTER (k < 45) / n_beats * span_s / 300 AS lf_power,
    sum(explained) FILTER (k >= 45) / n_beats * span_s / 300 AS hf_power,
    if(hf_power >= 1e-6, lf_power / hf_power, NULL) AS lf_hf_ratio
FROM powers GROUP BY 1, 2, 3, 4, 5
"""
