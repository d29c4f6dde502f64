"""The energy queries in plain SQL."""

from pulseloom.plans.common_sql import AS_OF, MERGED_ACM, UTC_TS
from pulseloom.plans.uploads_sql import SAMPLES


def steps(points: str, gap_ms: int = 500) -> str:
    """Build a subquery of deltas between each user's consecutive points, skipping points with a null axis."""
    return f"""(
        SELECT user_id, device_address, ts_ns, ts_ns - lag(ts_ns) OVER w AS gap_ns,
            if(gap_ns < {gap_ms}000000, x_acm - lag(x_acm) OVER w, NULL) AS dx,
            if(gap_ns < {gap_ms}000000, y_acm - lag(y_acm) OVER w, NULL) AS dy,
            if(gap_ns < {gap_ms}000000, z_acm - lag(z_acm) OVER w, NULL) AS dz,
            sqrt(dx * dx + dy * dy + dz * dz) AS magnitude
        FROM {points} WHERE x_acm IS NOT NULL AND y_acm IS NOT NULL AND z_acm IS NOT NULL
        WINDOW w AS (PARTITION BY user_id ORDER BY ts_ns, device_address)
    )"""


def buckets(
    points: str = "acm_points",
    seconds: int = 5,
    threshold: int = 200,
    gap_ms: int = 500,
) -> str:
    """Build a subquery of energy per user and time bucket, keeping buckets with more than `threshold` deltas."""
    return f"""(
        SELECT user_id, make_timestamp((ts_ns // {seconds * 10**9} + 1) * {seconds * 10**6}) AS bucket_end,
            count(magnitude) AS n_diffs, sum(magnitude ORDER BY ts_ns, device_address) AS energy
        FROM {steps(points, gap_ms)} GROUP BY ALL HAVING n_diffs > {threshold}
    )"""


def energy_at_both_resolutions(points: str) -> str:
    return f"""SELECT '5s' AS width, * FROM {buckets(points)}
    UNION ALL SELECT '1min', * FROM {buckets(points, 60, 2000)}"""


ENERGY_5S = f"SELECT * FROM {buckets()}"

ENERGY_1MIN = f"SELECT * FROM {buckets(seconds=60, threshold=2000)}"

STREAM_ENERGY = ENERGY_5S

MOTION_DELTAS = f"SELECT * FROM {steps('acm_points')}"

SAMPLE_GAPS = f"""
SELECT user_id, make_timestamp(ts_ns // 1000)::DATE AS day, count(*) AS n_points,
    1e9 / nullif(avg(gap_ns) FILTER (gap_ns < 500000000), 0) AS rate_hz,
    count(*) FILTER (gap_ns >= 500000000) AS n_pauses, max(gap_ns) FILTER (gap_ns >= 500000000) AS longest_pause_ns
FROM {steps("acm_points")} GROUP BY ALL
"""

INCREMENTAL_ENERGY = energy_at_both_resolutions("acm_points")

STREAM_LIVE_ENERGY = INCREMENTAL_ENERGY

ENERGY_BY_GAP = " UNION ALL ".join(
    f"""SELECT user_id, {gap_ms} AS gap_ms,
        count(*) AS n_buckets, sum(n_diffs)::BIGINT AS n_diffs, sum(energy) AS energy
    FROM {buckets(gap_ms=gap_ms)} GROUP BY user_id""" for gap_ms in (25, 100, 500, 2000)
)

ENERGY_RESUME_POINT = f"""
WITH covered AS (FROM acm_points WHERE written_at < TIMESTAMPTZ '2024-01-30 00:00:00Z'),
lasts AS (SELECT user_id, max(bucket_end) AS last_end FROM {buckets("covered")} GROUP BY ALL),
firsts AS (SELECT user_id, min({UTC_TS}) AS first_ts FROM acm_points WHERE x_acm IS NOT NULL GROUP BY ALL)
SELECT user_id, coalesce(last_end, first_ts) AS resume_ts, if(last_end IS NULL, 'first_sample', 'energy') AS origin,
    floor((epoch_us({AS_OF}) - epoch_us(resume_ts)) / 86400e6)::BIGINT AS backlog_days
FROM firsts LEFT JOIN lasts USING (user_id)
"""

BACKFILL_SLICES = f"""
WITH backlog AS (SELECT user_id, unnest(range(backlog_days + 1)) AS days_back FROM ({ENERGY_RESUME_POINT})),
slices AS (
    SELECT *, {AS_OF} - to_days(days_back + 1) AS slice_start, {AS_OF} - to_days(days_back) AS slice_end FROM backlog
)
SELECT user_id, days_back, row_number() OVER (PARTITION BY user_id ORDER BY slice_start) AS slice_no,
    slice_start, slice_end, count(*) AS n_points
FROM slices JOIN acm_points USING (user_id)
WHERE ts_ns > epoch_ns(slice_start) AND ts_ns < epoch_ns(slice_end)
GROUP BY user_id, days_back, slice_start, slice_end
"""

REFRESH_ENERGY = f"""
WITH {MERGED_ACM}
SELECT user_id, bucket_end,
    CASE WHEN was.energy IS NULL THEN 'inserted' WHEN now.energy IS NULL THEN 'deleted' ELSE 'updated' END
        AS change_kind,
    was.energy AS old_energy, now.energy AS new_energy
FROM {buckets()} was FULL JOIN {buckets("merged_acm")} now USING (user_id, bucket_end)
WHERE coalesce(abs(was.energy - now.energy) > 0.000001, true)
"""

UPLOADS_TO_ENERGY = f"""
WITH {SAMPLES},
uploaded AS (
    SELECT user_id, device_address, ts_ns, x AS x_acm, y AS y_acm, z AS z_acm FROM motion WHERE signal = 'acm'
    QUALIFY row_number() OVER (PARTITION BY user_id, device_address, ts_ns ORDER BY file_name DESC) = 1
)
{energy_at_both_resolutions("uploaded")}
"""

ACTIVITY_BOUTS = f"""
WITH active AS (
    SELECT *, epoch_us(bucket_end) // 5000000 - row_number() OVER (PARTITION BY user_id ORDER BY bucket_end) AS bout
    FROM {buckets()} WHERE energy > 10
)
SELECT user_id, min(bucket_end) - INTERVAL 5 SECOND AS start_ts, max(bucket_end) AS end_ts, count(*) AS n_buckets,
    sum(energy) AS total_energy, max(energy) AS peak_energy
FROM active GROUP BY user_id, bout
"""

PEAK_ENERGY_WINDOWS = f"""
SELECT user_id, (bucket_end - INTERVAL 5 SECOND)::DATE AS day,
    row_number() OVER (PARTITION BY user_id, day ORDER BY round(energy, 6) DESC, bucket_end)::INT AS place,
    bucket_end, energy
FROM {buckets()} QUALIFY place <= 3
"""
