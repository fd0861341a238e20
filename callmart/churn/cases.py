"""Case tables for churn modelling, with one row per customer and month.

:func:`build_case_table` is a retrospective view of a closed period: it is keyed by month number, and tenure and the
service flag use all available data. This suits descriptive analysis, but a churner's tenure stops at the contract
end date and therefore leaks the label unless :data:`CORRECTIONS` are applied.
:func:`point_in_time_cases` uses only data available at the end of each month and includes customers with no usage.
Use it to train production models.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmart.functions import dates, money
from callmart.functions.flags import any_flag, flag
from callmart.operators.keys import count_keys
from callmart.periods import ObservationWindow, next_month
from callmart.warehouse.lifecycle import active_months
from callmart.warehouse.pricing import (
    FACT_COLUMNS,
    apply_tariff,
    deduplicate_and_join_callers,
)
from callmart.warehouse.records import CallType, is_call_type

LABEL = "churned"
CASE_KEY = ["phone_number", "month_num"]
POINT_IN_TIME_KEY = ["phone_number", "month_start"]

# Predictors shared by both tables. Any predictor not in NUMERIC_PREDICTORS is categorical.
BASE_PREDICTORS = [
    "cost_per_month",
    "total_calls",
    "plan_id",
    "nrs",
    "age",
    "county",
    "years_under_contract",
    "made_custserv",
    "made_roaming",
    "made_international",
]
CASE_PREDICTORS = ["month_num", *BASE_PREDICTORS]
POINT_IN_TIME_PREDICTORS = BASE_PREDICTORS
NUMERIC_PREDICTORS = [
    "month_num",
    "cost_per_month",
    "total_calls",
    "age",
    "years_under_contract",
]

USAGE_FLAGS = {
    "made_custserv": CallType.SERVICE,
    "made_roaming": CallType.ROAMING,
    "made_international": CallType.INTERNATIONAL,
}

# Optional corrections that prevent data leakage from outside a case's month.
CORRECTIONS = ("service", "tenure", "label")


def build_case_table(
    fact: DataFrame,
    customers: DataFrame,
    window: ObservationWindow,
    corrections: Collection[str] = (),
) -> DataFrame:
    """Build one row per customer and month number with call records: spend, usage, profile and churn label.

    The fact table is aggregated before the customer join, so even a high-volume phone contributes at most twelve rows.
    See :func:`apply_corrections` for ``corrections``.
    """
    return apply_corrections(build_base_cases(fact, customers, window), corrections)


def build_base_cases(
    fact: DataFrame, customers: DataFrame, window: ObservationWindow
) -> DataFrame:
    """Build uncorrected cases with the columns :func:`apply_corrections` needs, so all variants share one scan."""
    spend_aggs = [
        money.total("total_cost").alias("cost_per_month"),
        F.count("*").alias("total_calls"),
    ]
    next_month_start = F.add_months(dates.month_start(F.max("call_time")), 1).alias(
        "next_month"
    )
    correction_cols = [
        "made_custserv_in_month",
        "next_month",
        "contract_start_date",
        "end_date",
    ]
    return (
        aggregate_monthly_usage_flags(fact, *spend_aggs, next_month_start)
        .join(_with_final_tenure(customers, window), "phone_number")
        .select(
            _case_id(),
            "phone_number",
            *CASE_PREDICTORS,
            _next_month_churn_label(),
            *correction_cols,
        )
    )


def apply_corrections(
    cases: DataFrame, corrections: Collection[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply the selected :data:`CORRECTIONS`. A case's next month is the month after its latest call.

    - ``service``: set ``made_custserv`` only for a service call within the case's month.
    - ``tenure``: measure tenure to the start of the next month for both churners and non-churners.
    - ``label``: require the contract to end in the next calendar month, including December-to-January rollover.

    The ``keep`` columns are appended after the case table columns.
    """
    if unknown := set(corrections) - set(CORRECTIONS):
        raise ValueError(
            f"Unknown correction {min(unknown)}; choose from {', '.join(CORRECTIONS)}."
        )
    next_month_start = F.col("next_month")
    correction_exprs = {
        "service": ("made_custserv", F.col("made_custserv_in_month")),
        "tenure": (
            "years_under_contract",
            dates.years_between(F.col("contract_start_date"), next_month_start),
        ),
        "label": (
            LABEL,
            flag(dates.month_start(F.col("end_date")) == next_month_start),
        ),
    }
    overrides = dict(correction_exprs[name] for name in corrections)
    columns = ("case_id", "phone_number", *CASE_PREDICTORS, LABEL, *keep)
    return cases.select(
        *(
            overrides[name].alias(name) if name in overrides else name
            for name in columns
        )
    )


def build_case_labels(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the keys, IDs and labels of :func:`build_case_table`. ``records`` may be unpriced or have duplicates."""
    months = (
        records.select("phone_number", F.month("call_time").alias("month_num"))
        .dropna()
        .distinct()
    )
    return months.join(customers, "phone_number").select(
        *CASE_KEY, _case_id(), _next_month_churn_label()
    )


def repeated_case_ids(cases: DataFrame) -> DataFrame:
    """Find duplicate case IDs. IDs have no separator, so phone 51 in January collides with phone 5 in November."""
    return count_keys(cases, ["case_id"]).filter(F.col("row_count") > 1)


def aggregate_monthly_usage_flags(records: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate the roaming, international and service flags, plus ``measures``, by phone and month number.

    ``made_custserv`` is set for every month if the phone has any service record, even one with a null timestamp;
    ``made_custserv_in_month`` is set only for months with a service record. Duplicates do not affect the flags.
    """
    monthly = (
        records.filter(F.col("phone_number").isNotNull())
        .groupBy("phone_number", F.month("call_time").alias("month_num"))
        .agg(
            any_flag(is_call_type(CallType.ROAMING)).alias("made_roaming"),
            any_flag(is_call_type(CallType.INTERNATIONAL)).alias("made_international"),
            any_flag(F.col("service_rows") > 0).alias("made_custserv_in_month"),
            *measures,
        )
    )
    has_service_call = F.max("made_custserv_in_month").over(
        Window.partitionBy("phone_number")
    )
    flagged = monthly.select(
        *CASE_KEY,
        has_service_call.alias("made_custserv"),
        *monthly.columns[len(CASE_KEY) :],
    )
    return flagged.filter(F.col("month_num").isNotNull())


def churn_call_facts(
    traffic: DataFrame,
    customers: DataFrame,
    call_rates: DataFrame,
    window: ObservationWindow,
) -> DataFrame:
    """Enrich each call record with its cost, month, caller's contract dates and tenure, and monthly churn label.

    A single customer lookup provides both the pricing plan and the contract dates.
    """
    contract_cols = ["contract_start_date", "end_date", "years_under_contract"]
    callers = _with_final_tenure(customers, window).select(
        "phone_number", "plan_id", *contract_cols
    )
    return (
        apply_tariff(deduplicate_and_join_callers(traffic, callers), call_rates)
        .withColumn("month_num", F.month("call_time"))
        .select(*FACT_COLUMNS, "month_num", *contract_cols, _next_month_churn_label())
    )


def aggregate_calendar_usage(fact: DataFrame) -> DataFrame:
    """Aggregate ``total_calls``, ``revenue``, ``last_call`` and the usage flags by phone and calendar month."""
    return (
        fact.dropna(subset=["phone_number", "call_time"])
        .groupBy(
            "phone_number", dates.month_start(F.col("call_time")).alias("month_start")
        )
        .agg(
            F.count("*").alias("total_calls"),
            money.total("total_cost").alias("revenue"),
            F.max("call_time").alias("last_call"),
            *(
                any_flag(is_call_type(call_type)).alias(name)
                for name, call_type in USAGE_FLAGS.items()
            ),
        )
    )


def point_in_time_cases(
    usage: DataFrame,
    customers: DataFrame,
    window: ObservationWindow,
    include_silent: bool = True,
) -> DataFrame:
    """Build one row per active customer and month in the window, with features as of month end.

    ``usage`` comes from :func:`aggregate_calendar_usage`. Months with no usage are included by default, because
    inactivity often precedes churn.
    """
    month_end = F.add_months("month_start", 1)
    feature_exprs = {
        "cost_per_month": money.coalesce_zero("revenue"),
        "age": dates.whole_years_between(F.col("dob"), month_end),
        "years_under_contract": dates.years_between(
            F.col("contract_start_date"), month_end
        ),
    }
    return (
        active_months(customers, window)
        .join(usage, POINT_IN_TIME_KEY, "left" if include_silent else "inner")
        .fillna(0, subset=["total_calls", *USAGE_FLAGS])
        .withColumns(feature_exprs)
        .select(*POINT_IN_TIME_KEY, *POINT_IN_TIME_PREDICTORS, LABEL)
    )


def _case_id() -> Column:
    return F.concat("phone_number", F.col("month_num").cast("string")).alias("case_id")


def _next_month_churn_label() -> Column:
    return flag(F.month("end_date") == F.col("month_num") + 1).alias(LABEL)


def _with_final_tenure(customers: DataFrame, window: ObservationWindow) -> DataFrame:
    """Recompute tenure for ended contracts as of the end of the observed month before churn, or null if none."""
    cutoff_dates = {day.month: day for day in map(next_month, window.months)}
    cutoff_by_month = F.map_from_arrays(
        F.lit(list(cutoff_dates)), F.lit(list(cutoff_dates.values()))
    )
    tenure_at_cutoff = dates.years_between(
        F.col("contract_start_date"), cutoff_by_month[F.month("end_date")]
    )
    tenure = F.when(
        F.col("end_date").isNull(), F.col("years_under_contract")
    ).otherwise(tenure_at_cutoff)
    return customers.withColumn("years_under_contract", tenure)
