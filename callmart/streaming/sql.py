"""DuckDB reference queries over the raw tables, used to independently verify the streaming jobs' final output."""

from callmart.warehouse.sql import WITH_STAR

RUNNING_BILLS = f"""{WITH_STAR}
SELECT phone_number, date_trunc('month', call_time)::DATE AS month_start, count(*) AS total_calls,
       sum(total_cost)::DECIMAL(18,2) AS revenue, max(call_time) AS last_call
FROM fact SEMI JOIN customers USING (phone_number) WHERE call_time IS NOT NULL GROUP BY ALL
"""

HOURLY_TRAFFIC = f"""{WITH_STAR}
SELECT source, date_trunc('hour', call_time) AS hour_start, count(*) AS row_count,
       sum(if(duration > 0, duration, 0))::BIGINT AS total_seconds,
       count(*) FILTER (phone_number IS NULL OR call_time IS NULL OR coalesce(duration, -1) < 0) AS faulty_rows
FROM traffic GROUP BY 1, 2
"""

SILENCES = f"""{WITH_STAR}, moments AS (
    SELECT DISTINCT phone_number, call_time FROM traffic WHERE phone_number IS NOT NULL AND call_time IS NOT NULL
)
SELECT phone_number, call_time AS silent_from,
       lead(call_time) OVER (PARTITION BY phone_number ORDER BY call_time) AS resumed_at
FROM moments QUALIFY coalesce(resumed_at, max(call_time) OVER ()) >= call_time + INTERVAL 336 HOUR
"""

CONTRACT_HISTORY = """
SELECT update_id, phone_number, is_deleted, plan_id, nrs, contract_end_date, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY phone_number ORDER BY updated_at, update_id) AS valid_to,
       valid_to IS NULL AND NOT is_deleted AS is_current
FROM (SELECT DISTINCT * FROM contract_updates)
"""
