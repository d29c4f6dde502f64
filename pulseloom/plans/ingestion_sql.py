"""The ingestion queries in plain SQL."""

from pulseloom.plans.common_sql import MERGED_ACM, POINTS
from pulseloom.plans.energy_sql import (
    ENERGY_1MIN,
    ENERGY_5S,
    energy_at_both_resolutions,
    buckets,
)
from pulseloom.plans.rollups_sql import DAILY_COUNTS
from pulseloom.plans.uploads_sql import ENVELOPES, SAMPLES, build_time_repair_sql

UPLOADED = """uploaded AS (
    SELECT signal, user_id, device_address, ts_ns, x, y, z, sensibility, file_name, pos, run_hour FROM motion
    UNION ALL BY NAME
    SELECT 'rri' AS signal, user_id, first_device AS device_address, ts_ns, rr_ms, file_name, pos, run_hour
    FROM repaired
)"""

INGESTED = f"""{SAMPLES}, {build_time_repair_sql("user_id")}, {UPLOADED}, {POINTS},
ingested AS (
    SELECT *, bool_or(file_name IS NULL) OVER (PARTITION BY signal, user_id, device_address, ts_ns) AS was_stored
    FROM (
        FROM uploaded
        UNION ALL BY NAME
        SELECT signal, user_id, device_address, ts_ns, sensibility, rr_ms,
            coalesce(x_acm, x_gyro) AS x, coalesce(y_acm, y_gyro) AS y, coalesce(z_acm, z_gyro) AS z
        FROM points)
    QUALIFY row_number() OVER (
        PARTITION BY signal, user_id, device_address, ts_ns ORDER BY file_name DESC NULLS LAST, pos DESC) = 1
)"""

FILE_LEDGER = f"""
WITH {SAMPLES}
SELECT file_name, if(reason IS NULL, 'written', 'failed') AS status, reason, n_samples FROM ledger
"""

INGEST_RRI = f"WITH {INGESTED} SELECT user_id, device_address, ts_ns, rr_ms FROM ingested WHERE signal = 'rri'"

INGEST_MOTION = f"""
WITH {INGESTED}
SELECT signal, user_id, device_address, ts_ns, x, y, z, sensibility FROM ingested WHERE signal <> 'rri'
"""

INGEST_INBOX = f"""
WITH {INGESTED}
SELECT signal, user_id, make_timestamp(ts_ns // 1000)::DATE AS day, count(*) AS n_points,
    count(*) FILTER (NOT was_stored) AS n_inserted, count(file_name) FILTER (was_stored) AS n_replaced
FROM ingested GROUP BY ALL
"""

STREAM_INGEST = f"""
WITH {SAMPLES}, {build_time_repair_sql("user_id, run_hour")}, {UPLOADED}
SELECT signal, user_id, device_address, ts_ns, x, y, z, rr_ms, file_name, run_hour FROM uploaded
QUALIFY row_number() OVER (
    PARTITION BY signal, user_id, device_address, ts_ns ORDER BY run_hour DESC, file_name DESC, pos DESC) = 1
"""

UPSERT_POINTS = f"""
WITH {MERGED_ACM}
SELECT user_id, device_address, ts_ns, x_acm, y_acm, z_acm, sensibility,
    make_timestamp(epoch_us(written_at)) AS written_at
FROM merged_acm
"""

STREAM_UPSERT_POINTS = """
SELECT DISTINCT user_id, device_address, ts_ns, write_seq, x_acm, y_acm, z_acm, sensibility FROM acm_writes
WHERE write_seq IN (SELECT max(write_seq) FROM acm_writes GROUP BY user_id, device_address, ts_ns)
"""

WRITE_BOUNDED = """
WITH sized AS (SELECT *, ceil(count(*) OVER (PARTITION BY user_id) / 5000)::BIGINT AS n_chunks FROM acm_points),
chunked AS (SELECT *, ntile(n_chunks) OVER (PARTITION BY user_id ORDER BY ts_ns, device_address) AS chunk_no FROM sized)
SELECT user_id, chunk_no, count(*) AS n_points, min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns
FROM chunked GROUP BY ALL
"""

ERASE_USERS = f"""
WITH {ENVELOPES}, {POINTS},
owned(dataset, user_id) AS (
    SELECT signal || '_points', user_id FROM points
    UNION ALL SELECT 'acm_writes', user_id FROM acm_writes
    UNION ALL SELECT 'uploads', coalesce(user_id, split_part(file_name, '_', 1)) FROM envelopes
    UNION ALL SELECT 'daily_counts', user_id FROM ({DAILY_COUNTS})
    UNION ALL SELECT 'energy_5s', user_id FROM ({ENERGY_5S})
    UNION ALL SELECT 'energy_1min', user_id FROM ({ENERGY_1MIN})
)
SELECT dataset, user_id, count(*) FILTER (user_id NOT IN ('u1', 'U15')) AS n_kept, count(*) - n_kept AS n_exported
FROM owned GROUP BY 1, 2
"""

FROZEN = "frozen AS (SELECT file_name FROM uploaded WHERE ts_ns >= 1706569200000000000 AND ts_ns < 1706572800000000000)"

RECOVER_FAILED_WRITES = f"""
WITH {SAMPLES}, {build_time_repair_sql("user_id")}, {UPLOADED}, {FROZEN},
runs AS (
    SELECT file_name, 1 + bool_or(file_name IN (FROM frozen)) OVER (
        PARTITION BY signal_type, if(signal_type = 'RrInterval', user_id, file_name))::INT AS run_no
    FROM ledger WHERE reason IS NULL
),
winners AS (
    SELECT max(file_name) FILTER (run_no = 1) AS at_first,
        first(file_name ORDER BY run_no DESC, file_name DESC) AS at_last
    FROM uploaded JOIN runs USING (file_name) GROUP BY signal, user_id, device_address, ts_ns
)
SELECT file_name, if(run_no = 2, 'write_error', reason) AS first_reason, run_no,
    if(run_no = 1, (SELECT count(*) FROM winners WHERE at_first = file_name), NULL) AS n_stored_first,
    if(run_no > 0, (SELECT count(*) FROM winners WHERE at_last = file_name), NULL) AS n_stored_final
FROM ledger LEFT JOIN runs USING (file_name)
"""

STREAM_RECOVER_WRITES = f"""
WITH {SAMPLES}, {build_time_repair_sql("user_id, run_hour")}, {UPLOADED}, {FROZEN},
outcomes AS (
    SELECT file_name, bool_or(file_name IN (FROM frozen)) OVER (
        PARTITION BY signal_type, run_hour, if(signal_type = 'RrInterval', user_id, file_name)) AS replayed
    FROM ledger WHERE reason IS NULL
)
SELECT signal, user_id, device_address, ts_ns, x, y, z, rr_ms, file_name, replayed
FROM uploaded JOIN outcomes USING (file_name)
QUALIFY row_number() OVER (
    PARTITION BY signal, user_id, device_address, ts_ns ORDER BY run_hour DESC, file_name DESC, pos DESC) = 1
"""

SERIES_CATALOGUE = f"""
WITH {INGESTED},
final_acm AS (
    FROM (
        SELECT user_id, device_address, ts_ns, x AS x_acm, y AS y_acm, z AS z_acm FROM ingested WHERE signal = 'acm'
        UNION ALL BY NAME FROM acm_writes)
    QUALIFY row_number() OVER (PARTITION BY user_id, device_address, ts_ns ORDER BY write_seq DESC NULLS LAST) = 1
),
side_by_side AS (
    SELECT user_id, device_address, ts_ns, x_acm, y_acm, z_acm FROM final_acm
    UNION ALL BY NAME
    SELECT user_id, device_address, ts_ns, x AS x_gyro, y AS y_gyro, z AS z_gyro, rr_ms
    FROM ingested WHERE signal <> 'acm'
    UNION ALL BY NAME
    SELECT user_id, '' AS device_address, epoch_ns(bucket_end) AS ts_ns, energy AS energy_by_5s
    FROM {buckets("final_acm")}
)
SELECT user_id, device_address, field, count(*) AS n_values, min(ts_ns) AS first_ts_ns, max(ts_ns) AS last_ts_ns
FROM side_by_side UNPIVOT (reading FOR field IN (rr_ms, x_acm, y_acm, z_acm, x_gyro, y_gyro, z_gyro, energy_by_5s))
GROUP BY ALL
"""


def _escape_tag(column: str) -> str:
    return rf"replace(replace(regexp_replace({column}, '([\\, =])', '\\\1', 'g'), chr(10), '\n'), chr(13), '\r')"


EXPORT_STORE_DUMP = f"""
WITH {POINTS},
tagged AS (
    SELECT *, rr_ms AS "RrInterval",
        CASE signal WHEN 'acm' THEN 'MotionAccelerometer' WHEN 'gyro' THEN 'MotionGyroscope' ELSE 'RrInterval' END
            || ',device_address=' || {_escape_tag("device_address")} || ',user=' || {_escape_tag("user_id")} AS series
    FROM points
),
pairs AS (
    SELECT series, ts_ns, field, reading, NULL AS text_value
    FROM tagged UNPIVOT (reading FOR field IN ("RrInterval", x_acm, y_acm, z_acm, x_gyro, y_gyro, z_gyro))
    UNION ALL SELECT series, ts_ns, 'sensibility', NULL, sensibility FROM tagged WHERE sensibility IS NOT NULL
    UNION ALL
    SELECT 'MotionAccelerometer,user=' || {_escape_tag("user_id")}, epoch_ns(bucket_end), 'energy_by_' || width, energy, NULL
    FROM ({energy_at_both_resolutions("acm_points")})
)
SELECT series, ts_ns, field, (count(*) OVER (PARTITION BY series, ts_ns))::INT AS n_fields, reading, text_value
FROM pairs
"""
