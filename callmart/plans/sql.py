"""DuckDB reference queries over the raw tables, used to independently verify the jobs' stored outputs."""

from callmart.reports import sql as reports
from callmart.sources.sql import PARSED_CALL_LINES
from callmart.warehouse.sql import (
    CONTRACT_DATE_ANOMALIES,
    WITH_STAR,
    corrected_calls,
    fact_with_calls,
)

WAREHOUSE_SUMMARY = f"""{WITH_STAR}
SELECT 'call_fact' AS table_name, count(*) AS row_count, sum(total_cost)::DECIMAL(18,2) AS revenue FROM fact
UNION ALL SELECT 'customers', count(DISTINCT phone_number), NULL FROM customers
UNION ALL SELECT 'date_dim', count(DISTINCT call_time), NULL FROM traffic
UNION ALL SELECT 'contract_plans', count(*), NULL FROM contract_plans
UNION ALL SELECT 'rate_types', count(*), NULL FROM rate_types
UNION ALL SELECT 'call_rates', count(*), NULL FROM call_rates
UNION ALL SELECT 'nrs_descriptor', count(*), NULL FROM nrs_descriptor
"""

FACT_SUMMARY = f"""{WITH_STAR}
SELECT date_trunc('month', call_time)::DATE AS month_start, count(*) AS record_count,
       sum(total_cost)::DECIMAL(18,2) AS revenue
FROM fact GROUP BY ALL
"""

UPDATED_CONTRACTS = f"""{WITH_STAR}, last_updates AS (
    FROM contract_updates
    QUALIFY row_number() OVER (PARTITION BY phone_number ORDER BY (updated_at, update_id) DESC) = 1
)
SELECT * EXCLUDE (end_date), NULL::BIGINT AS last_update_id FROM contracts ANTI JOIN last_updates USING (phone_number)
UNION ALL SELECT * EXCLUDE (update_id, updated_at, is_deleted), update_id FROM last_updates WHERE NOT is_deleted
"""

REFRESHED_MONTHS = f"""{WITH_STAR}, all_calls AS (
    FROM calls UNION ALL SELECT * EXCLUDE (file_name, line_no, status) FROM ({PARSED_CALL_LINES}) WHERE status = 'ok'
), stages AS (
    SELECT 'built' AS stage, * FROM fact
    UNION ALL SELECT 'streamed', * FROM ({fact_with_calls("all_calls")})
    UNION ALL SELECT 'corrected', * FROM ({fact_with_calls(corrected_calls("all_calls"))})
)
SELECT stage, date_trunc('month', call_time)::DATE AS month_start, count(*) AS record_count,
       count(total_cost) AS priced_count, count(DISTINCT phone_number) AS callers,
       sum(total_cost)::DECIMAL(18,2) AS revenue, count(DISTINCT call_time) AS date_rows
FROM stages GROUP BY ALL
"""

CLOSED_JANUARY = f"""{WITH_STAR}
SELECT phone_number, count(*) AS total_calls, count(DISTINCT [call_type]) AS bill_items,
       sum(total_cost)::DECIMAL(18,2) AS revenue,
       if(revenue IS NULL, NULL, rank() OVER (ORDER BY revenue DESC NULLS LAST)) AS ranking
FROM fact WHERE month(call_time) = 1 AND phone_number IS NOT NULL GROUP BY phone_number
"""

_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d\d?/(\d\d?|[A-Za-z]{3})/\d{4}"

CHECKED_CONTRACTS = f"""{WITH_STAR}, trimmed AS (
    SELECT * RENAME (end_date AS strict), trim(coalesce(contract_end_date, ''), ' ') AS written FROM contracts
)
SELECT * EXCLUDE (strict, written),
       if(regexp_full_match(written, '{_DATE_PATTERN}') AND NOT contains(written, '0000'),
          try_strptime(written, ['%d/%m/%Y', '%d/%b/%Y', '%Y-%m-%d', '%Y/%m/%d'])::DATE, NULL) AS end_date,
       CASE WHEN written = '' THEN 'open' WHEN strict IS NOT NULL THEN 'valid'
            WHEN end_date IS NOT NULL THEN 'repaired' ELSE 'unreadable' END AS status
FROM trimmed
"""

PACKED_REPORTS = {
    "revenue_totals": reports.REVENUE_TOTALS,
    "revenue_by_quarter": reports.REVENUE_BY_QUARTER,
    "revenue_by_month": reports.REVENUE_BY_MONTH,
    "customer_revenue_rank": reports.CUSTOMER_REVENUE_RANK,
    "customer_revenue_rank_by_month": reports.CUSTOMER_REVENUE_RANK_BY_MONTH,
    "average_cost_by_customer": reports.AVERAGE_COST_BY_CUSTOMER,
    "monthly_bills": reports.MONTHLY_BILLS,
    "itemized_bills": reports.ITEMIZED_BILLS,
    "revenue_by_plan": reports.REVENUE_BY_PLAN,
    "revenue_by_plan_and_call_type": reports.REVENUE_BY_PLAN_AND_CALL_TYPE,
    "average_cost_by_call_type": reports.AVERAGE_COST_BY_CALL_TYPE,
    "customer_base_summary": reports.CUSTOMER_BASE_SUMMARY,
    "age_distribution": reports.CUSTOMERS_BY_AGE,
    "customers_by_grade": reports.CUSTOMERS_BY_GRADE,
    "customers_by_county": reports.CUSTOMERS_BY_COUNTY,
    "customers_by_location": reports.CUSTOMERS_BY_LOCATION,
    "customers_by_tenure": reports.CUSTOMER_TENURES,
    "contract_date_anomalies": CONTRACT_DATE_ANOMALIES,
    "inactive_customers": reports.INACTIVE_CUSTOMERS,
    "cancellations_by_end_date": reports.CANCELLATIONS_BY_END_DATE,
    "monthly_churn_rate": reports.MONTHLY_CHURN_RATE,
    "call_period_coverage": reports.CALL_PERIOD_COVERAGE,
    "calls_by_customer": reports.CALLS_BY_CUSTOMER,
    "calls_by_customer_month": reports.CALLS_BY_CUSTOMER_MONTH,
    "calls_by_time_of_day": reports.CALLS_BY_TIME_OF_DAY,
    "calls_by_weekday": reports.CALLS_BY_WEEKDAY,
    "calls_by_day": reports.CALLS_BY_DAY,
    "calls_by_month": reports.CALLS_BY_MONTH,
    "last_call_by_customer": reports.LAST_CALL_BY_CUSTOMER,
}

PACK_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({query})"
    for name, query in PACKED_REPORTS.items()
)
