"""DuckDB reference queries that build case tables and splits from the raw tables to cross-check the Spark jobs."""

from callmart.churn.cases import CASE_PREDICTORS, NUMERIC_PREDICTORS
from callmart.warehouse.sql import WITH_STAR, whole_years_between, years_between


def _hash_bucket_sql(key: str) -> str:
    return f"(('0x' || left(md5('0:' || {key}), 8))::BIGINT % 100)::INTEGER"


WITH_CASES = f"""{WITH_STAR}, widened AS (
    SELECT fact.*, month(call_time)::INTEGER AS month_num, contract_start_date, end_date, CASE
        WHEN end_date IS NULL THEN years_under_contract
        WHEN month(end_date) BETWEEN 2 AND 5 THEN {years_between("contract_start_date", "make_date(2021, month(end_date), 1)")}
        END AS years_under_contract,
        coalesce(month(end_date) = month(call_time) + 1, false)::INTEGER AS churned
    FROM fact LEFT JOIN customer_dim USING (phone_number)
), usage_flags AS (
    SELECT phone_number, month(call_time)::INTEGER AS month_num,
           coalesce(phone_number IN (SELECT phone_number FROM customer_service), false)::INTEGER AS made_custserv,
           max(if(call_type = 4, 1, 0)) AS made_roaming, max(if(call_type = 3, 1, 0)) AS made_international,
           max(if(source = 'customer_service', 1, 0)) AS made_custserv_in_month
    FROM traffic WHERE phone_number IS NOT NULL AND call_time IS NOT NULL GROUP BY 1, 2
), spend AS (
    SELECT phone_number, month_num, years_under_contract, churned, sum(total_cost)::DECIMAL(18,2) AS cost_per_month,
           count(*) AS total_calls
    FROM widened GROUP BY ALL
), cases AS (
    SELECT phone_number || month_num AS case_id, phone_number, month_num, cost_per_month, total_calls, plan_id, nrs,
           age, county, spend.years_under_contract, made_custserv, made_roaming, made_international, churned
    FROM spend JOIN usage_flags USING (phone_number, month_num) JOIN customer_dim USING (phone_number)
), split_cases AS (
    SELECT *, {_hash_bucket_sql("case_id")} AS bucket, if(bucket <= 20, 'test', 'train') AS split FROM cases
)"""

LABELLED_CALL_FACTS = f"{WITH_CASES} FROM widened"

MONTHLY_USAGE_FLAGS = f"{WITH_CASES} FROM usage_flags"

CASE_TABLE = f"{WITH_CASES} FROM cases"

POINT_IN_TIME_CASES = f"""{WITH_STAR}, closing AS (
    SELECT *, (month_start + INTERVAL 1 MONTH)::DATE AS closes FROM active_months
)
SELECT a.phone_number, month_start, coalesce(sum(total_cost), 0)::DECIMAL(18,2) AS cost_per_month,
       count(f.phone_number) AS total_calls, a.plan_id, nrs, {whole_years_between("dob", "closes")} AS age, county,
       {years_between("contract_start_date", "closes")} AS years_under_contract, max(if(call_type = 6, 1, 0)) AS made_custserv,
       max(if(call_type = 4, 1, 0)) AS made_roaming, max(if(call_type = 3, 1, 0)) AS made_international, churned
FROM closing a LEFT JOIN fact f ON f.phone_number = a.phone_number AND date_trunc('month', call_time) = month_start
GROUP BY a.phone_number, month_start, closes, a.plan_id, nrs, dob, county, contract_start_date, churned
"""

SPLIT_BY_CASE = f"{WITH_CASES} SELECT phone_number, month_num, case_id, bucket, split, churned FROM split_cases"

SPLIT_BY_CUSTOMER = f"""{WITH_CASES}
SELECT phone_number, month_num, case_id, {_hash_bucket_sql("phone_number")} AS bucket,
       if(bucket <= 20, 'test', 'train') AS split, churned
FROM cases
"""

UNDERSAMPLED_CASES = f"""{WITH_CASES}
SELECT phone_number, month_num, case_id, bucket, churned FROM split_cases WHERE bucket > if(churned = 1, 20, 80)
"""

_COLUMN_ROLES = {
    "case_id": "identifier",
    "phone_number": "identifier",
    "churned": "target",
}

ATTRIBUTE_PROFILE = (
    f"{WITH_CASES}, training AS (FROM split_cases WHERE split = 'train')\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS attribute_name, '{_COLUMN_ROLES.get(name, "predictor")}' AS usage_type,
               '{"numerical" if name in NUMERIC_PREDICTORS else "categorical"}' AS attribute_type, count(*) AS case_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count
        FROM training"""
        for name in [*_COLUMN_ROLES, *CASE_PREDICTORS]
    )
)
