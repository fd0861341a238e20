"""DuckDB SQL versions of the exact reports, run on the raw tables to independently validate the Spark jobs."""

from callmart.warehouse.sql import TIME_OF_DAY, WITH_STAR, cost, rounded_quotient

_WITH_TIMED = f"""{WITH_STAR}, timed AS (
    SELECT *, month(call_time)::INTEGER AS month_num, monthname(call_time) AS month_name,
           date_trunc('month', call_time)::DATE AS month_start
    FROM fact WHERE call_time IS NOT NULL
)"""
_REVENUE = "sum(total_cost)::DECIMAL(18,2)"
_AVERAGE_COST = rounded_quotient(
    "(sum(total_cost) * 100)::HUGEINT", "count(total_cost)"
)
_CHURN = f"sum(churned)::BIGINT AS leavers, {rounded_quotient('10000 * sum(churned)', 'count(*)', 'DECIMAL(5,2)')} AS churn_pct"

REVENUE_TOTALS = f"""{WITH_STAR}
SELECT count(*) AS record_count, count(total_cost) AS priced_count, {_REVENUE} AS total_revenue,
       {_AVERAGE_COST} AS average_cost, count(DISTINCT phone_number) AS active_callers
FROM fact
"""

REVENUE_BY_QUARTER = f"""{_WITH_TIMED}
SELECT quarter(call_time)::INTEGER AS quarter, {_REVENUE} AS revenue FROM timed GROUP BY ALL
"""

REVENUE_BY_MONTH = (
    f"{_WITH_TIMED} SELECT month_name, {_REVENUE} AS revenue FROM timed GROUP BY ALL"
)

CUSTOMER_REVENUE_RANK = f"""{WITH_STAR}
SELECT *, rank() OVER (ORDER BY revenue DESC) AS ranking
FROM (SELECT phone_number, {_REVENUE} AS revenue FROM fact WHERE total_cost IS NOT NULL GROUP BY ALL)
"""

CUSTOMER_REVENUE_RANK_BY_MONTH = f"""{_WITH_TIMED}
SELECT *, rank() OVER (PARTITION BY month_num ORDER BY revenue DESC) AS ranking
FROM (SELECT month_num, phone_number, {_REVENUE} AS revenue FROM timed WHERE total_cost IS NOT NULL GROUP BY ALL)
"""

AVERAGE_COST_BY_CUSTOMER = f"{WITH_STAR} SELECT phone_number, {_AVERAGE_COST} AS average_cost FROM fact GROUP BY 1"

REVENUE_BY_PLAN = f"""{WITH_STAR}
SELECT plan_id, contract_name AS plan_name, {_REVENUE} AS revenue
FROM fact JOIN contract_plans ON contract_id = plan_id GROUP BY ALL
"""

REVENUE_BY_PLAN_AND_CALL_TYPE = f"""{WITH_STAR}
SELECT plan_id, contract_name AS plan_name, call_type, rate_name AS type_name, {_REVENUE} AS revenue
FROM fact JOIN contract_plans ON contract_id = plan_id JOIN rate_types ON rate_type_id = call_type GROUP BY ALL
"""

AVERAGE_COST_BY_CALL_TYPE = f"""{WITH_STAR}
SELECT call_type, rate_name, {_AVERAGE_COST} AS average_cost
FROM fact JOIN rate_types ON rate_type_id = call_type GROUP BY 1, 2
"""

REVENUE_BY_COUNTY_AND_GRADE = f"""{WITH_STAR}
SELECT county, nrs, nrs_label, count(DISTINCT phone_number) AS callers, count(*) AS total_calls, {_REVENUE} AS revenue
FROM fact JOIN customer_dim USING (phone_number) LEFT JOIN nrs_descriptor USING (nrs) GROUP BY ALL
"""

REVENUE_PER_ACTIVE_CUSTOMER = f"""{_WITH_TIMED}
SELECT a.month_start, a.plan_id, count(DISTINCT a.phone_number) AS active_customers,
       count(DISTINCT t.phone_number) AS callers, coalesce({_REVENUE}, 0) AS revenue,
       {rounded_quotient("(revenue * 100)::HUGEINT", "active_customers")} AS revenue_per_customer
FROM active_months a LEFT JOIN timed t USING (phone_number, month_start) GROUP BY 1, 2
"""

MONTHLY_BILLS = f"""{_WITH_TIMED}
SELECT phone_number, month_num, month_name, {_REVENUE} AS revenue FROM timed GROUP BY ALL
"""

ITEMIZED_BILLS = f"""{_WITH_TIMED}, billable AS (FROM timed WHERE phone_number IS NOT NULL)
SELECT month_num, 'item' AS row_level, phone_number, call_type, {_REVENUE} AS total FROM billable GROUP BY 1, 3, 4
UNION ALL SELECT month_num, 'customer', phone_number, NULL, {_REVENUE} FROM billable GROUP BY 1, 3
UNION ALL SELECT month_num, 'total', NULL, NULL, {_REVENUE} FROM billable GROUP BY 1
"""

CHEAPEST_PLANS = f"""{WITH_STAR}, priced AS (
    FROM fact WHERE total_cost IS NOT NULL
), paid AS (
    SELECT phone_number, plan_id, count(*) AS call_count, {_REVENUE} AS current_cost FROM priced GROUP BY ALL
), quotes AS (
    SELECT phone_number, t.plan_id AS best_plan_id, count(*) AS call_count,
           sum({cost("duration", "t.cost_per_minute")})::DECIMAL(18,2) AS best_cost
    FROM priced JOIN call_rates t ON t.call_type_id = call_type GROUP BY ALL
)
SELECT phone_number, plan_id, current_cost, best_plan_id, best_cost, (current_cost - best_cost)::DECIMAL(18,2) AS saving
FROM paid JOIN quotes USING (phone_number, call_count)
QUALIFY row_number() OVER (PARTITION BY phone_number ORDER BY best_cost, best_plan_id <> plan_id, best_plan_id) = 1
"""

DOUBLE_BILLED_CONNECTIONS = f"""{WITH_STAR}
SELECT phone_number, connection_id, count(*) AS charges, {_REVENUE} AS billed,
       (billed - max(total_cost))::DECIMAL(18,2) AS overcharge
FROM fact WHERE total_cost > 0 GROUP BY 1, 2 HAVING charges > 1
"""

RECOVERABLE_REVENUE = f"""{WITH_STAR}, owners AS (
    SELECT *, ltrim(regexp_replace(phone_number, '[^0-9]', '', 'g'), '0') AS digits FROM contracts
    QUALIFY digits <> '' AND count(*) OVER (PARTITION BY digits) = 1
)
SELECT r.phone_number AS written_as, o.phone_number AS customer_phone, count(*) AS record_count,
       sum({cost("duration", "cost_per_minute")})::DECIMAL(18,2) AS recoverable
FROM records r
JOIN owners o ON digits = ltrim(regexp_replace(r.phone_number, '[^0-9]', '', 'g'), '0')
LEFT JOIN call_rates t ON t.plan_id = o.plan_id AND t.call_type_id = r.call_type
WHERE r.phone_number <> o.phone_number GROUP BY 1, 2
"""

CUSTOMER_BASE_SUMMARY = f"""{WITH_STAR}
SELECT count(*) AS customer_count, {rounded_quotient("100 * sum(age)", "count(age)", "DECIMAL(7,2)")} AS average_age,
       {rounded_quotient("(100 * sum(years_under_contract))::HUGEINT", "count(*)", "DECIMAL(7,2)")} AS average_tenure,
       min(years_under_contract) AS minimum_tenure
FROM customer_dim
"""

CUSTOMERS_BY_AGE = (
    f"{WITH_STAR} SELECT age, count(*) AS customer_count FROM customer_dim GROUP BY ALL"
)

CUSTOMERS_BY_GRADE = f"""{WITH_STAR}
SELECT nrs, nrs_label, nrs_description, count(*) AS customer_count
FROM contracts JOIN nrs_descriptor USING (nrs) GROUP BY ALL
"""

CUSTOMERS_BY_COUNTY = f"{WITH_STAR} SELECT county, count(*) AS customer_count FROM customer_dim GROUP BY ALL"

CUSTOMERS_BY_LOCATION = f"{WITH_STAR} SELECT location, count(*) AS customer_count FROM customer_dim GROUP BY ALL"

CUSTOMER_TENURES = (
    f"{WITH_STAR} SELECT phone_number, years_under_contract FROM customer_dim"
)

SHORTEST_TENURES = f"{WITH_STAR} FROM customer_dim QUALIFY rank() OVER (ORDER BY years_under_contract) = 1"

INACTIVE_CUSTOMERS = f"{WITH_STAR} SELECT phone_number FROM customers EXCEPT SELECT phone_number FROM traffic"

CALL_PERIOD_COVERAGE = f"""{WITH_STAR}, bounds AS (
    SELECT min(call_time) AS earliest_call, max(call_time) AS latest_call, 31 * 86400000000::HUGEINT AS whole_month
    FROM traffic
), elapsed AS (
    SELECT *, whole_month * date_diff('month', earliest_call, latest_call) + CASE
        WHEN day(earliest_call) = day(latest_call) THEN 0
        WHEN earliest_call::DATE = last_day(earliest_call) AND latest_call::DATE = last_day(latest_call) THEN 0
        ELSE date_diff('microsecond', date_trunc('month', latest_call), latest_call)
            - date_diff('microsecond', date_trunc('month', earliest_call), earliest_call) END AS microseconds
    FROM bounds
)
SELECT earliest_call, latest_call, {rounded_quotient("100 * microseconds", "whole_month", "DECIMAL(9,2)")} AS months_covered
FROM elapsed
"""

CALLS_BY_CUSTOMER = f"{WITH_STAR} SELECT phone_number, count(*) AS total_calls FROM records GROUP BY ALL"

CALLS_BY_CUSTOMER_MONTH = f"""{_WITH_TIMED}
SELECT month_num, phone_number, count(*) AS total_calls FROM timed GROUP BY ALL
"""

CALLS_BY_TIME_OF_DAY = f"""{_WITH_TIMED}
SELECT {TIME_OF_DAY} AS time_of_day, count(*) AS total_calls FROM timed GROUP BY ALL
"""

CALLS_BY_WEEKDAY = f"{_WITH_TIMED} SELECT dayname(call_time) AS day_name, count(*) AS total_calls FROM timed GROUP BY 1"

CALLS_BY_DAY = f"{_WITH_TIMED} SELECT call_time::DATE AS call_date, count(*) AS total_calls FROM timed GROUP BY ALL"

CALLS_BY_MONTH = f"{_WITH_TIMED} SELECT month_num, month_name, count(*) AS total_calls FROM timed GROUP BY ALL"

LAST_CALL_BY_CUSTOMER = f"{WITH_STAR} SELECT phone_number, max(call_time) AS last_call FROM traffic GROUP BY ALL"

MONTHLY_USAGE_CHANGE = f"""{_WITH_TIMED}, this_month AS (
    SELECT phone_number, month_start, count(*) AS made FROM timed WHERE phone_number IS NOT NULL GROUP BY ALL
), last_month AS (
    SELECT phone_number, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, made AS made_before FROM this_month
)
SELECT phone_number, month_start, coalesce(made, 0) AS total_calls, coalesce(made_before, 0) AS previous_calls,
       {rounded_quotient("10000 * (total_calls - previous_calls)", "previous_calls")} AS change_pct
FROM this_month FULL JOIN last_month USING (phone_number, month_start)
WHERE month_start <= (SELECT max(month_start) FROM this_month)
"""

DAILY_PEAK_CONCURRENCY = f"""{WITH_STAR}, spans AS (
    SELECT date_trunc('second', call_time) AS starts, starts + to_seconds(duration) AS ends
    FROM records WHERE call_time IS NOT NULL AND duration > 0
), edges AS (
    SELECT unnest([starts, ends]) AS moment, unnest([1, -1]) AS step FROM spans
    UNION ALL SELECT DISTINCT unnest(range(date_trunc('day', starts)::TIMESTAMP, ends, INTERVAL 1 DAY)), 0 FROM spans
), levels AS (
    SELECT moment::DATE AS call_date, (sum(step) OVER (ORDER BY moment))::BIGINT AS peak_calls, moment AS peak_at
    FROM edges
)
FROM levels WHERE peak_calls > 0
QUALIFY row_number() OVER (PARTITION BY call_date ORDER BY peak_calls DESC, peak_at) = 1
"""

CANCELLATIONS_BY_END_DATE = f"""{WITH_STAR}
SELECT written AS contract_end_date, count(written) AS cancellations
FROM (SELECT nullif(contract_end_date, '') AS written FROM contracts) GROUP BY ALL
"""

MONTHLY_CHURN_RATE = f"""{WITH_STAR}
SELECT month_start, coalesce(active, 0) AS active_customers, coalesce(leavers, 0) AS leavers, churn_pct
FROM observed_months
LEFT JOIN (SELECT month_start, count(*) AS active, {_CHURN} FROM active_months GROUP BY 1) USING (month_start)
"""

CHURN_RATE_BY_SEGMENT = f"""{WITH_STAR}, segmented AS (
    SELECT month_start, 'plan' AS segment_kind, plan_id::VARCHAR AS segment, churned FROM active_months
    UNION ALL SELECT month_start, 'grade', nrs, churned FROM active_months
    UNION ALL SELECT month_start, 'county', county, churned FROM active_months
)
SELECT month_start, segment_kind, segment, count(*) AS active_customers, {_CHURN} FROM segmented GROUP BY 1, 2, 3
"""

CHURN_BY_SERVICE_CALLS = f"""{WITH_STAR}, contacts AS (
    SELECT churned, (
        SELECT count(DISTINCT connection_id) FROM customer_service s
        WHERE s.phone_number = a.phone_number AND date_trunc('month', s.call_time) = a.month_start
    ) AS service_calls
    FROM active_months a
)
SELECT service_calls, count(*) AS customer_months, {_CHURN} FROM contacts GROUP BY 1
"""

REVENUE_LOST_TO_CHURN = f"""{_WITH_TIMED}, marked AS (
    SELECT timed.*, end_date > month_start AND end_date <= month_start + INTERVAL 1 MONTH AS is_leaver
    FROM timed JOIN contracts USING (phone_number) WHERE total_cost IS NOT NULL
)
SELECT month_start, plan_id, {_REVENUE} AS revenue, sum(if(is_leaver, total_cost, 0))::DECIMAL(18,2) AS leaver_revenue,
       count(DISTINCT phone_number) FILTER (is_leaver) AS paying_leavers
FROM marked GROUP BY 1, 2
"""

CONTRACT_SURVIVAL_CURVE = f"""{WITH_STAR}, counts AS (
    SELECT date_diff('month', contract_start_date, month_start)::INTEGER AS tenure_months, count(*) AS at_risk,
           sum(churned)::BIGINT AS leavers
    FROM active_months GROUP BY 1
)
SELECT *, product(1 - leavers / at_risk) OVER (ORDER BY tenure_months) AS survival FROM counts
"""
