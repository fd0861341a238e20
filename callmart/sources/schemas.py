"""Explicit schemas for all raw tables. Avoiding schema inference preserves leading zeros in phone numbers."""

_CONNECTION_SCHEMA = (
    "connection_id string, phone_number string, call_time timestamp_ntz, duration int"
)
_CALL_SCHEMA = f"{_CONNECTION_SCHEMA}, is_international string, is_roaming string"
_CONTRACT_SCHEMA = "phone_number string, dob date, plan_id bigint, nrs string, contract_start_date date, contract_end_date string"

SCHEMAS = {
    "calls": _CALL_SCHEMA,
    "voicemails": f"{_CONNECTION_SCHEMA}, call_type_id bigint",
    "customer_service": f"{_CONNECTION_SCHEMA}, call_type_id bigint",
    "customers": _CONTRACT_SCHEMA,
    "call_file_lines": "file_name string, line_no bigint, line_text string",
    "late_calls": f"delivery_id bigint, delivered_at timestamp_ntz, {_CALL_SCHEMA}",
    "contract_updates": f"update_id bigint, updated_at timestamp_ntz, is_deleted boolean, {_CONTRACT_SCHEMA}",
    "contract_plans": "contract_id bigint, contract_name string",
    "rate_types": "rate_type_id bigint, rate_name string",
    "call_rates": "call_type_id bigint, plan_id bigint, cost_per_minute decimal(10,2)",
    "phone_codes": "prefix bigint, location string, county string",
    "nrs_descriptor": "nrs string, nrs_label string, nrs_description string",
}

# The three tables of connection records from the telephone exchange.
CALL_FEEDS = ("calls", "voicemails", "customer_service")
