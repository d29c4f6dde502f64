"""Plain SQL implementations of the rollups and dashboard queries."""

from pulseloom.plans.common_sql import (
    AS_OF,
    MERGED_ACM,
    POINTS,
    READINGS,
    UTC_DAY,
    UTC_MINUTE,
    UTC_TS,
)
from pulseloom.plans.energy_sql import energy_at_both_resolutions
from pulseloom.plans.outliers_sql import IS_OUTLIER

DAILY_COUNTS = f"""
WITH {READINGS}
SELECT user_id, {UTC_DAY} AS day, field, count(*) AS n FROM readings WHERE reading IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_COUNTS = DAILY_COUNTS

STREAM_COUNTED_WRITES = f"""
WITH {MERGED_ACM}
SELECT user_id, {UTC_DAY} AS day, field, count(*) AS n
FROM merged_acm UNPIVOT (reading FOR field IN (x_acm, y_acm, z_acm)) GROUP BY ALL
"""

REFRESH_DAILY_COUNTS = f"""
WITH {MERGED_ACM},
states AS (SELECT *, 'before' AS state FROM acm_points UNION ALL BY NAME SELECT *, 'after' AS state FROM merged_acm),
counts AS (
    SELECT user_id, {UTC_DAY} AS day, field,
        count(reading) FILTER (state = 'before') AS n_before, count(reading) FILTER (state = 'after') AS n_after
    FROM states UNPIVOT INCLUDE NULLS (reading FOR field IN (x_acm, y_acm, z_acm)) GROUP BY ALL
)
SELECT * FROM counts SEMI JOIN (SELECT user_id, {UTC_DAY} AS day FROM acm_writes) USING (user_id, day)
"""

DISTINCT_USERS = f"WITH {POINTS} SELECT DISTINCT user_id FROM points"

SCAN_USER_RANGE = f"""
SELECT user_id, device_address, {UTC_TS} AS ts, ts_ns, x_acm, y_acm, z_acm, sensibility FROM acm_points
WHERE user_id = 'u1' AND ts_ns > epoch_ns({AS_OF} - INTERVAL 30 DAY) AND ts_ns < epoch_ns({AS_OF} - INTERVAL 1 DAY)
"""

FIRST_LAST_POINTS = f"""
WITH {READINGS}
SELECT user_id, field, min(ts_ns) AS first_ts_ns, first(reading ORDER BY ts_ns, device_address) AS first_reading,
    max(ts_ns) AS last_ts_ns, last(reading ORDER BY ts_ns, device_address) AS last_reading
FROM readings WHERE reading IS NOT NULL GROUP BY ALL
"""

RESAMPLE_RIGHT = f"""
WITH {READINGS}
SELECT user_id, field, {UTC_MINUTE} + INTERVAL 1 MINUTE AS bucket_end, count(*) AS n,
    round(sum(reading), 6) AS total, min(reading) AS lowest, max(reading) AS highest
FROM readings WHERE reading IS NOT NULL GROUP BY ALL
"""

LATE_DATA_AUDIT = f"""
WITH {POINTS}
SELECT signal, user_id, {UTC_DAY} AS day, count(*) AS n_points,
    count(*) FILTER (make_timestamp(epoch_us(written_at))::DATE > {UTC_DAY}) AS n_late,
    count(*) FILTER (ts > written_at) AS n_future,
    max(floor((epoch_us(written_at) - epoch_us(ts)) / 1e6))::BIGINT AS max_delay_s
FROM points GROUP BY ALL
"""

DAILY_COVERAGE = f"""
WITH {POINTS},
covered AS (
    SELECT user_id, date_trunc('second', {UTC_TS}) AS instant, list(DISTINCT signal) AS signals
    FROM points WHERE coalesce(x_acm + y_acm + z_acm, x_gyro + y_gyro + z_gyro, rr_ms) IS NOT NULL GROUP BY ALL
)
SELECT user_id, instant::DATE AS day, count(*) FILTER ('acm' IN signals) AS acm_seconds,
    count(*) FILTER ('gyro' IN signals) AS gyro_seconds, count(*) FILTER ('rri' IN signals) AS rri_seconds,
    count(*) FILTER (len(signals) = 3) AS all_seconds
FROM covered GROUP BY ALL
"""

SIGNAL_COUNTS = f"""count(*) FILTER (signal = 'acm') AS n_acm, count(*) FILTER (signal = 'gyro') AS n_gyro,
    count(*) FILTER (signal = 'rri') AS n_rri, count(*) FILTER ({IS_OUTLIER}) AS n_implausible"""

HOME_DASHBOARD = f"""
WITH {POINTS},
dated AS (
    SELECT *, {UTC_TS} > {AS_OF} AS future, epoch_us(written_at) - epoch_us(ts) > 730 * 86400000000 AS backdated,
        if(future OR backdated, NULL, {UTC_TS}) AS seen
    FROM points
)
SELECT user_id,
    CASE WHEN max(seen) > {AS_OF} - INTERVAL 1 DAY THEN 'active' WHEN max(seen) > {AS_OF} - INTERVAL 7 DAY THEN 'idle'
        ELSE 'silent' END AS status,
    min(seen) AS first_seen, max(seen) AS last_seen, count(DISTINCT {UTC_DAY}) AS n_days,
    count(DISTINCT device_address) AS n_devices, {SIGNAL_COUNTS},
    count(*) FILTER (seen > {AS_OF} - INTERVAL 1 DAY) AS n_last_day, count(*) FILTER (future) AS n_future,
    count(*) FILTER (backdated) AS n_backdated, n_implausible / count(*) AS implausible_share
FROM dated GROUP BY user_id
"""

USER_ZOOM_DASHBOARD = f"""
WITH {POINTS},
per_minute AS (
    SELECT user_id, {UTC_MINUTE} AS minute_start, {SIGNAL_COUNTS},
        60000 / avg(rr_ms) FILTER (rr_ms BETWEEN 300 AND 2000) AS heart_rate,
        stddev_samp(rr_ms) FILTER (rr_ms BETWEEN 300 AND 2000) AS sdnn
    FROM points GROUP BY ALL
),
movement AS (
    SELECT user_id, date_trunc('minute', bucket_end - INTERVAL 1 SECOND) AS minute_start,
        max(e.energy) FILTER (width = '1min') AS energy, max(e.energy) FILTER (width = '5s') AS peak_energy_5s,
        5 * count(*) FILTER (width = '5s' AND e.energy > 10) AS active_seconds
    FROM ({energy_at_both_resolutions("acm_points")}) e GROUP BY ALL
)
SELECT * FROM per_minute LEFT JOIN movement USING (user_id, minute_start)
"""
