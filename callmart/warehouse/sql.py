"""DuckDB reference queries that derive the warehouse tables from raw data to independently verify the Spark jobs."""


def rounded_quotient(
    numerator: str, denominator: str, sql_type: str = "DECIMAL(18,2)"
) -> str:
    """Build SQL that divides two integers, rounds half away from zero and scales the result by 0.01."""
    hundredths = f"sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * nullif({denominator}, 0)))"
    return f"(({hundredths})::DECIMAL(30,0) * 0.01)::{sql_type}"


def cost(seconds: str, price_per_minute: str) -> str:
    """Build SQL for the cost of a single call."""
    return rounded_quotient(f"{seconds} * ({price_per_minute} * 100)::HUGEINT", "60")


def years_between(start: str, end: str) -> str:
    """Build SQL for the years between two dates, rounded to two decimal places."""
    return rounded_quotient(
        f"100 * {_scaled_months_between(start, end)}", "372", "DECIMAL(7,2)"
    )


def whole_years_between(start: str, end: str) -> str:
    """Build SQL for the number of completed years between two dates."""
    return f"floor({_scaled_months_between(start, end)} / 372)::INTEGER"


def _scaled_months_between(start: str, end: str) -> str:
    day_diff = f"if({start} = last_day({start}) AND {end} = last_day({end}), 0, day({end}) - day({start}))"
    return f"(31 * date_diff('month', {start}, {end}) + {day_diff})"


def _classify_calls_sql(calls_table: str) -> str:
    return f"""
    SELECT connection_id, phone_number, call_time, duration, CASE
        WHEN is_roaming = 'TRUE' THEN 4
        WHEN is_international = 'TRUE' THEN 3
        WHEN is_roaming = 'FALSE' AND is_international = 'FALSE' AND hour(call_time) NOT BETWEEN 9 AND 16 THEN 2
        ELSE 1 END::BIGINT AS call_type
    FROM {calls_table}"""


def _price_records_sql(records_table: str) -> str:
    return f"""
    SELECT r.*, c.plan_id, t.cost_per_minute, {cost("r.duration", "t.cost_per_minute")} AS total_cost
    FROM {records_table} r
    LEFT JOIN contracts c ON c.phone_number = r.phone_number
    LEFT JOIN call_rates t ON t.plan_id = c.plan_id AND t.call_type_id = r.call_type"""


def fact_with_calls(calls_table: str) -> str:
    """Build SQL for the fact table, reading from ``calls_table`` instead of ``calls``."""
    return _price_records_sql(
        f"({_classify_calls_sql(calls_table)} UNION FROM voicemails UNION FROM customer_service)"
    )


def corrected_calls(calls_table: str) -> str:
    """Build a subquery for ``calls_table`` with late-arriving calls upserted by connection ID."""
    return f"""(
    FROM {calls_table} WHERE connection_id NOT IN (SELECT connection_id FROM late_calls)
    UNION ALL
    SELECT * EXCLUDE (delivery_id, delivered_at) FROM late_calls
    QUALIFY row_number() OVER (PARTITION BY connection_id ORDER BY delivered_at DESC, delivery_id DESC) = 1)"""


AS_OF = "DATE '2023-10-31'"

# CTEs shared by most queries. DuckDB only evaluates the ones a query references.
WITH_STAR = f"""
WITH classified AS ({_classify_calls_sql("calls")}
), traffic AS (
    SELECT *, 'calls' AS source FROM classified
    UNION ALL SELECT *, 'voicemails' FROM voicemails
    UNION ALL SELECT *, 'customer_service' FROM customer_service
), records AS (
    SELECT DISTINCT * EXCLUDE (source) FROM traffic
), dated_contracts AS (
    SELECT DISTINCT *, CASE
        WHEN regexp_full_match(contract_end_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND contract_end_date > '0001'
        THEN try_cast(contract_end_date AS DATE) END AS end_date
    FROM customers
), contracts AS (
    FROM dated_contracts QUALIFY rank() OVER (PARTITION BY phone_number ORDER BY contract_start_date DESC) = 1
), fact AS ({_price_records_sql("records")}
), customer_dim AS (
    SELECT c.*, {whole_years_between("dob", AS_OF)} AS age,
           {years_between("contract_start_date", f"coalesce(end_date, {AS_OF})")} AS years_under_contract, location, county
    FROM contracts c
    LEFT JOIN phone_codes ON prefix BETWEEN 0 AND 999 AND starts_with(substr(phone_number, 2), prefix::VARCHAR)
    QUALIFY row_number() OVER (PARTITION BY phone_number ORDER BY prefix DESC) = 1
), observed_months AS (
    SELECT make_date(2021, number, 1) AS month_start FROM range(1, 5) months(number)
), active_months AS (
    SELECT *, coalesce(end_date <= month_start + INTERVAL 1 MONTH, false)::INTEGER AS churned
    FROM customer_dim
    JOIN observed_months ON contract_start_date <= month_start AND coalesce(end_date > month_start, true)
)"""

_WITH_CORRECTIONS = (
    f"{WITH_STAR}, corrected_fact AS ({fact_with_calls(corrected_calls('calls'))})"
)

CURRENT_CONTRACTS = f"""{WITH_STAR}
SELECT * EXCLUDE (end_date),
       (SELECT count(*) - 1 FROM dated_contracts d WHERE d.phone_number = c.phone_number) AS superseded_count
FROM contracts c
"""

CLASSIFIED_CALLS = f"{WITH_STAR} FROM classified"

CALL_RECORDS = f"{WITH_STAR} FROM records"

CALL_FACT = f"{WITH_STAR} FROM fact"

CORRECTED_CALL_FACT = f"{_WITH_CORRECTIONS} FROM corrected_fact"

CUSTOMER_DIMENSION = f"{WITH_STAR} FROM customer_dim"

TIME_OF_DAY = """CASE WHEN hour(call_time) < 6 THEN 'Night' WHEN hour(call_time) < 12 THEN 'Morning'
    WHEN hour(call_time) < 18 THEN 'Afternoon' ELSE 'Evening' END"""

DATE_DIMENSION = f"""{WITH_STAR}
SELECT DISTINCT call_time AS date_long, quarter(call_time)::INTEGER AS quarter, month(call_time)::INTEGER AS month_num,
       monthname(call_time) AS month_name, dayname(call_time) AS day_name, {TIME_OF_DAY} AS time_of_day
FROM traffic WHERE call_time IS NOT NULL
"""

PRIMARY_KEY_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, ({key})::VARCHAR AS key_value, count(*) AS row_count,
               count(DISTINCT whole_row) AS version_count
        FROM {table} whole_row GROUP BY key_value HAVING count(*) > 1 OR key_value IS NULL"""
    for table, key in {
        "calls": "connection_id",
        "voicemails": "connection_id",
        "customer_service": "connection_id",
        "customers": "phone_number",
        "contract_plans": "contract_id",
        "rate_types": "rate_type_id",
        "call_rates": "plan_id || '|' || call_type_id",
    }.items()
)

FOREIGN_KEY_VIOLATIONS = f"""{WITH_STAR}, used (check_name, key_value) AS (
    SELECT 'fact_customer', phone_number FROM fact
    UNION ALL SELECT 'fact_plan', plan_id::VARCHAR FROM fact
    UNION ALL SELECT 'fact_call_type', call_type::VARCHAR FROM fact
    UNION ALL SELECT 'fact_tariff', plan_id || '|' || call_type FROM fact
    UNION ALL SELECT 'customer_grade', nrs FROM contracts
), listed (check_name, key_value) AS (
    SELECT 'fact_customer', phone_number FROM customers
    UNION ALL SELECT 'fact_plan', contract_id::VARCHAR FROM contract_plans
    UNION ALL SELECT 'fact_call_type', rate_type_id::VARCHAR FROM rate_types
    UNION ALL SELECT 'fact_tariff', plan_id || '|' || call_type_id FROM call_rates
    UNION ALL SELECT 'customer_grade', nrs FROM nrs_descriptor
)
SELECT check_name, key_value, count(*) AS row_count
FROM used ANTI JOIN listed USING (check_name, key_value) WHERE key_value IS NOT NULL GROUP BY ALL
"""

MERGE_RECONCILIATION = f"""{WITH_STAR}, counts AS (
    SELECT (SELECT count(*) FROM calls) AS calls_rows, (SELECT count(*) FROM voicemails) AS voicemail_rows,
           (SELECT count(*) FROM customer_service) AS service_rows, (SELECT count(*) FROM traffic) AS source_rows,
           (SELECT count(*) FROM records) AS merged_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM traffic)) AS distinct_per_feed
)
SELECT * EXCLUDE (distinct_per_feed), source_rows - distinct_per_feed AS repeats_within,
       distinct_per_feed - merged_rows AS repeats_across
FROM counts
"""

UNPRICED_RECORDS = f"""{WITH_STAR}
SELECT * EXCLUDE (cost_per_minute, total_cost), CASE
    WHEN phone_number IS NULL THEN 'no_phone'
    WHEN phone_number NOT IN (SELECT phone_number FROM customers) THEN 'unknown_phone'
    WHEN plan_id IS NULL THEN 'no_plan'
    WHEN call_type IS NULL THEN 'no_call_type'
    WHEN cost_per_minute IS NULL THEN 'no_tariff'
    ELSE 'no_duration' END AS reason
FROM fact WHERE total_cost IS NULL
"""

CONTRACT_DATE_ANOMALIES = f"""{WITH_STAR}
SELECT * EXCLUDE (end_date, age, location, county), CASE
    WHEN length(contract_end_date) > 0 AND end_date IS NULL THEN 'unreadable_end_date'
    WHEN years_under_contract < 0 THEN 'negative_tenure' END AS issue
FROM customer_dim WHERE issue IS NOT NULL
"""

CONTRACT_IN_FORCE_PRICES = f"""{WITH_STAR}, matched AS (
    SELECT r.*, contract_start_date, plan_id, CASE
        WHEN contract_start_date IS NULL THEN 'no_contract'
        WHEN end_date <= call_time::DATE THEN 'after_end'
        ELSE 'in_force' END AS status
    FROM records r
    LEFT JOIN dated_contracts d ON d.phone_number = r.phone_number AND contract_start_date <= call_time::DATE
    QUALIFY row_number() OVER (PARTITION BY r ORDER BY contract_start_date DESC) = 1
)
SELECT m.*, {cost("duration", "cost_per_minute")} AS total_cost
FROM matched m LEFT JOIN call_rates t ON t.plan_id = m.plan_id AND t.call_type_id = m.call_type
"""

BILL_ADJUSTMENTS = f"""{_WITH_CORRECTIONS}, lines AS (
    SELECT phone_number, call_time, total_cost AS old_cost, NULL AS new_cost FROM fact
    UNION ALL SELECT phone_number, call_time, NULL, total_cost FROM corrected_fact
)
SELECT phone_number, date_trunc('month', call_time)::DATE AS month_start,
       coalesce(sum(old_cost), 0)::DECIMAL(18,2) AS billed, coalesce(sum(new_cost), 0)::DECIMAL(18,2) AS restated,
       (restated - billed)::DECIMAL(18,2) AS adjustment
FROM lines WHERE call_time IS NOT NULL GROUP BY phone_number, month_start HAVING billed <> restated
"""
