"""The outlier reports in plain SQL."""

from pulseloom.plans.common_sql import (
    AS_OF,
    POINTS,
    READINGS,
    UTC_DAY,
    UTC_MINUTE,
    UTC_TS,
)

IS_OUTLIER = """greatest(abs(x_acm), abs(y_acm), abs(z_acm)) > 2 OR greatest(abs(x_gyro), abs(y_gyro), abs(z_gyro)) > 500
    OR rr_ms NOT BETWEEN 300 AND 2000"""

OUTLIER_ROWS = f"""
WITH {READINGS}
SELECT user_id, device_address, ts_ns, field, reading, if(reading < low, 'low', 'high') AS side
FROM readings WHERE is_outlier
"""

OUTLIER_SUMMARY = f"""
WITH {READINGS}
SELECT user_id, nullif(count(*) FILTER (field = 'rr_ms'), 0) AS rri_outliers,
    nullif(count(*) FILTER (field = 'x_acm'), 0) AS x_acm_outliers,
    nullif(count(*) FILTER (field = 'y_acm'), 0) AS y_acm_outliers,
    nullif(count(*) FILTER (field = 'z_acm'), 0) AS z_acm_outliers
FROM readings WHERE is_outlier AND signal <> 'gyro' GROUP BY ALL
"""

OUTLIERS_BY_DAY = f"""
WITH {READINGS},
counts AS (
    SELECT user_id, field, {UTC_DAY} AS day, count(*) AS n
    FROM readings WHERE is_outlier AND {UTC_TS} BETWEEN {AS_OF} - INTERVAL 6 MONTH AND {AS_OF} GROUP BY ALL
),
calendar AS (
    SELECT *, unnest(generate_series({AS_OF} - INTERVAL 6 MONTH, {AS_OF}, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT user_id, field FROM counts)
)
SELECT user_id, field, day, coalesce(n, 0) AS n FROM calendar LEFT JOIN counts USING (user_id, field, day)
"""

PUBLISH_OUTLIER_REPORT = f"""
WITH panels(panel, user_id, day, n_rr, n_x, n_y, n_z) AS (
    SELECT 'summary', user_id, NULL::DATE, * EXCLUDE (user_id) FROM ({OUTLIER_SUMMARY})
    UNION ALL
    SELECT if(field = 'rr_ms', 'rri', field[3:]), user_id, day, max(n) FILTER (field = 'rr_ms'),
        max(n) FILTER (field[1] = 'x'), max(n) FILTER (field[1] = 'y'), max(n) FILTER (field[1] = 'z')
    FROM ({OUTLIERS_BY_DAY}) GROUP BY ALL
)
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY user_id DESC, day) AS row_no, * EXCLUDE (panel) FROM panels
"""

SIGNAL_QUALITY_BY_DEVICE = f"""
WITH {READINGS}
SELECT device_address, field, count(*) AS n_points, count(DISTINCT user_id) AS n_users,
    count(*) - count(reading) AS n_null, count(*) FILTER (is_outlier) AS n_outliers,
    avg(is_outlier::INT) AS outlier_share
FROM readings GROUP BY ALL
"""

STREAM_OUTLIER_ALERTS = f"""
WITH {POINTS}
SELECT signal, user_id, device_address, {UTC_MINUTE} AS minute_start, count(*) AS n_bad,
    min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns
FROM points WHERE {IS_OUTLIER} GROUP BY ALL HAVING n_bad >= 3
"""
