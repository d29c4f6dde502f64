"""Plain SQL implementations of the sensor reports."""

from pulseloom.plans.common_sql import POINTS

WEAR_SESSIONS = f"""
WITH {POINTS},
marked AS (
    SELECT *, coalesce(ts_ns - lag(ts_ns) OVER (PARTITION BY user_id ORDER BY ts_ns) >= 300000000000, true) AS starts
    FROM points
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts_ns)::BIGINT AS session_no FROM marked)
SELECT user_id, session_no, min(ts_ns) AS start_ns, max(ts_ns) AS end_ns, count(*) FILTER (signal = 'acm') AS n_acm,
    count(*) FILTER (signal = 'gyro') AS n_gyro, count(*) FILTER (signal = 'rri') AS n_rri
FROM numbered GROUP BY ALL
"""

ALIGN_MOTION_SENSORS = """
WITH matched AS (
    SELECT a.*, if(a.ts_ns - g.ts_ns < 500000000, g.ts_ns, NULL) AS gyro_ts_ns
    FROM acm_points a
    ASOF LEFT JOIN gyro_points g ON a.user_id = g.user_id AND a.device_address = g.device_address AND a.ts_ns >= g.ts_ns
)
SELECT user_id, device_address, ts_ns, x_acm, y_acm, z_acm, gyro_ts_ns, x_gyro, y_gyro, z_gyro
FROM matched
LEFT JOIN (SELECT * RENAME (ts_ns AS gyro_ts_ns) FROM gyro_points) USING (user_id, device_address, gyro_ts_ns)
"""

STUCK_SENSOR_RUNS = """
WITH marked AS (
    SELECT *, coalesce(
        [x_acm, y_acm, z_acm] <> lag([x_acm, y_acm, z_acm]) OVER w OR ts_ns - lag(ts_ns) OVER w >= 500000000, true
    ) AS starts
    FROM acm_points WHERE x_acm IS NOT NULL AND y_acm IS NOT NULL AND z_acm IS NOT NULL
    WINDOW w AS (PARTITION BY user_id, device_address ORDER BY ts_ns)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id, device_address ORDER BY ts_ns) AS run FROM marked)
SELECT user_id, device_address, min(ts_ns) AS start_ns, max(ts_ns) AS end_ns, count(*) AS n_points, x_acm, y_acm, z_acm
FROM numbered GROUP BY user_id, device_address, run, x_acm, y_acm, z_acm HAVING n_points >= 50
"""

DEVICE_ASSIGNMENTS = f"""
WITH {POINTS},
marked AS (
    SELECT *, user_id IS DISTINCT FROM lag(user_id) OVER (PARTITION BY device_address ORDER BY ts_ns, user_id) AS starts
    FROM points
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY device_address ORDER BY ts_ns, user_id)::BIGINT AS period_no
    FROM marked
)
SELECT device_address, period_no, user_id, min(ts_ns) AS first_ns, max(ts_ns) AS last_ns, count(*) AS n_points,
    lead(min(ts_ns)) OVER (PARTITION BY device_address ORDER BY period_no) AS next_ns
FROM numbered GROUP BY device_address, period_no, user_id
"""

DEVICE_SHARING_GROUPS = f"""
WITH RECURSIVE {POINTS},
worn AS (SELECT DISTINCT user_id, device_address FROM points),
links AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM worn a JOIN worn b USING (device_address)),
reached AS (
    FROM links
    UNION SELECT reached.user_id, links.other FROM reached JOIN links ON reached.other = links.user_id
),
members AS (SELECT user_id, min(other) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS n_users, count(DISTINCT device_address) AS n_devices
    FROM members JOIN worn USING (user_id) GROUP BY ALL
)
SELECT user_id, group_id, n_users, n_devices FROM members JOIN sizes USING (group_id)
"""
