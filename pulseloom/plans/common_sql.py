"""Shared SQL expressions and CTEs. Timestamps are returned as timezone-naive UTC."""

UTC_TS = "make_timestamp(epoch_us(ts))"
UTC_DAY = f"{UTC_TS}::DATE"
UTC_MINUTE = f"date_trunc('minute', {UTC_TS})"
AS_OF = "TIMESTAMP '2024-01-31 12:00:00'"

POINTS = """points AS (
    SELECT 'acm' AS signal, * FROM acm_points
    UNION ALL BY NAME SELECT 'gyro' AS signal, * FROM gyro_points
    UNION ALL BY NAME SELECT 'rri' AS signal, * FROM rri_points
)"""

READINGS = f"""{POINTS},
limits(signal, field, low, high) AS (VALUES
    ('rri', 'rr_ms', 300, 2000),
    ('acm', 'x_acm', -2, 2), ('acm', 'y_acm', -2, 2), ('acm', 'z_acm', -2, 2),
    ('gyro', 'x_gyro', -500, 500), ('gyro', 'y_gyro', -500, 500), ('gyro', 'z_gyro', -500, 500)
),
readings AS (
    SELECT *, reading < low OR reading > high AS is_outlier
    FROM (FROM points UNPIVOT INCLUDE NULLS (
        reading FOR field IN (rr_ms, x_acm, y_acm, z_acm, x_gyro, y_gyro, z_gyro)))
    JOIN limits USING (signal, field)
)"""

MERGED_ACM = """merged_acm AS (
    FROM (FROM acm_points UNION ALL BY NAME FROM acm_writes)
    QUALIFY row_number() OVER (PARTITION BY user_id, device_address, ts_ns ORDER BY write_seq DESC NULLS LAST) = 1
)"""

ISO_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"


def iso_ns(text: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp into 128-bit epoch nanoseconds, or null if it is invalid."""
    zone = f"coalesce(nullif(regexp_extract({text}, '[+-]\\d\\d:\\d\\d$'), ''), 'Z')"
    seconds_ns = (
        f"epoch_us(try_cast({text}[:19] || {zone} AS TIMESTAMPTZ))::HUGEINT * 1000"
    )
    fraction_ns = f"rpad(regexp_extract({text}, '\\.(\\d+)', 1), 9, '0')::BIGINT"
    return f"CASE WHEN regexp_full_match({text}, '{ISO_TIME}') THEN {seconds_ns} + {fraction_ns} END"
