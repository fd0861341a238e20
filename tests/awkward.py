"""A small edge-case dataset for tests. All rows, including the malformed text, are synthetic."""

from datetime import date, datetime
from decimal import Decimal

at = datetime.fromisoformat
on = date.fromisoformat

REUSED_PHONE = "01 200 0001"
CHURNED_PHONE = "021 200 0002"
BACKDATED_PHONE = "0402 200 0003"
INACTIVE_PHONE = "040 200 0004"
NO_AREA_PHONE = "088 200 0005"
NO_PLAN_PHONE = "0529 200 0006"
UNKNOWN_PLAN_PHONE = "052 200 0007"
NON_ROAMING_NUMBER = "01 200 0008"
# The case ID for SHORT in November collides with the case ID for LONG in January.
SHORT, LONG = "01 5", "01 51"

CUSTOMERS = [
    (REUSED_PHONE, on("1940-01-01"), 3, "A", on("2016-01-01"), None),
    (REUSED_PHONE, on("1950-01-01"), 2, "A", on("2020-12-30"), "2021-01-04"),
    (REUSED_PHONE, on("1980-10-31"), 1, "A", on("2021-01-31"), None),
    (REUSED_PHONE, on("1980-10-31"), 1, "A", on("2021-01-31"), None),
    (CHURNED_PHONE, on("1980-11-01"), 2, "B", on("2020-02-01"), "2021-03-01"),
    (BACKDATED_PHONE, on("2000-02-29"), 3, "C1", on("2021-04-29"), "2021-02-01"),
    (INACTIVE_PHONE, on("1900-01-01"), 1, "c1", on("2020-01-15"), ""),
    (NO_AREA_PHONE, on("2090-01-01"), 2, "B ", on("2020-05-01"), "2021-02-30"),
    (NO_PLAN_PHONE, None, None, None, on("2019-02-28"), "2021-03-01 "),
    (UNKNOWN_PLAN_PHONE, on("1970-06-15"), 8, "", on("2020-02-29"), "2022-02-28"),
    (NON_ROAMING_NUMBER, on("1960-03-01"), 4, "A", on("2021-01-01"), "2021-04-15"),
    (SHORT, on("1990-01-01"), 1, "A", on("2018-07-09"), "2021-12-01"),
    (LONG, on("1990-01-01"), 1, "A", on("2018-07-09"), "2021-01-01"),
    ("", on("1990-01-01"), 1, "A", on("2020-01-01"), "2021-3-1"),
    ("0", on("1990-01-01"), 1, "A", on("2020-01-01"), "2021-03-01\n"),
]

CALLS = [
    ("c1", REUSED_PHONE, at("2021-01-04 08:59:59"), 60, "FALSE", "FALSE"),
    ("c2", REUSED_PHONE, at("2021-01-04 09:00:00"), 10, "FALSE", "FALSE"),
    ("c2", REUSED_PHONE, at("2021-01-04 09:00:00"), 10, "FALSE", "FALSE"),
    ("c2", REUSED_PHONE, at("2021-01-04 09:00:00"), 10, "NA", ""),
    ("c2", REUSED_PHONE, at("2021-01-04 09:00:00"), 70, "FALSE", "FALSE"),
    ("c3", CHURNED_PHONE, at("2021-01-09 16:59:59"), 60, "FALSE", "FALSE"),
    ("c4", CHURNED_PHONE, at("2021-01-09 17:00:00"), 60, "FALSE", "FALSE"),
    ("c5", CHURNED_PHONE, at("2021-02-01 00:00:00"), 90, "TRUE", "FALSE"),
    ("c6", BACKDATED_PHONE, at("2021-01-31 23:59:59.999999"), 30, "TRUE", "TRUE"),
    ("c7", NO_AREA_PHONE, at("2021-01-05 22:00:00"), 95, None, "FALSE"),
    ("c8", REUSED_PHONE, at("2021-02-10 12:00:00"), 0, "FALSE", "TRUE"),
    ("c9", REUSED_PHONE, at("2021-03-28 01:30:00"), -10, "true", "TRUE "),
    ("c10", REUSED_PHONE, None, 2_147_483_647, "FALSE", "FALSE"),
    ("c11", None, at("2021-02-02 02:00:00"), 60, "FALSE", "FALSE"),
    ("c12", "012000001", at("2021-02-02 12:00:00"), 60, "FALSE", "FALSE"),
    ("c13", NO_PLAN_PHONE, at("2021-03-03 12:00:00"), 60, "FALSE", "FALSE"),
    ("c14", UNKNOWN_PLAN_PHONE, at("2021-01-03 12:00:00"), 60, "FALSE", "FALSE"),
    ("c15", NON_ROAMING_NUMBER, at("2021-03-03 12:00:00"), 60, "FALSE", "TRUE"),
    ("c16", NON_ROAMING_NUMBER, at("2021-04-15 00:00:00"), None, "FALSE", "FALSE"),
    ("c17", NON_ROAMING_NUMBER, at("2021-04-01 00:00:00"), 600, "TRUE", "FALSE"),
    ("c18", SHORT, at("2020-11-30 12:00:00"), 60, "FALSE", "FALSE"),
    ("c19", LONG, at("2021-01-01 12:00:00"), 30, "FALSE", "FALSE"),
    ("c20", LONG, at("2020-01-20 12:00:00"), 30, "FALSE", "FALSE"),
    ("c21", "", at("2020-12-31 23:00:00"), 60, "FALSE", "FALSE"),
    ("c22", None, None, None, None, None),
    ("c22", None, None, None, None, None),
    ("both", CHURNED_PHONE, at("2021-02-03 10:00:00"), 120, "FALSE", "FALSE"),
    (
        'x"\r\n,é' + "y" * 2000,
        "withheld",
        at("2021-04-29 23:59:59"),
        1,
        " FALSE",
        "FALSE",
    ),
]

VOICEMAILS = [
    ("v1", REUSED_PHONE, at("2021-01-20 10:00:00"), 3, 5),
    ("v1", REUSED_PHONE, at("2021-01-20 10:00:00"), 3, 5),
    ("c3", CHURNED_PHONE, at("2021-01-09 16:59:59"), 60, 5),
    ("both", CHURNED_PHONE, at("2021-02-03 10:00:00"), 120, 1),
    ("v2", CHURNED_PHONE, at("2021-02-04 10:00:00"), 60, None),
    ("v3", CHURNED_PHONE, at("2021-02-05 10:00:00"), 60, 9),
    ("v4", NO_AREA_PHONE, at("2021-01-19 21:59:59"), 60, 4),
    ("c22", None, None, None, 1),
]

CUSTOMER_SERVICE = [
    ("s1", CHURNED_PHONE, at("2021-02-15 11:00:00"), 600, 6),
    ("s1", CHURNED_PHONE, at("2021-02-15 11:00:00"), 660, 6),
    ("s2", CHURNED_PHONE, at("2021-02-16 11:00:00"), 60, None),
    ("v1", REUSED_PHONE, at("2021-01-20 10:00:00"), 3, 5),
    ("s3", NON_ROAMING_NUMBER, None, 60, 6),
    ("s4", None, at("2021-02-15 11:00:00"), 60, 6),
]

FIRST_NIGHT = at("2021-04-30 02:00:00")
SECOND_NIGHT = at("2021-05-01 02:00:00")
LATE_CALLS = [
    (
        9,
        FIRST_NIGHT,
        "c2",
        REUSED_PHONE,
        at("2021-01-04 09:00:00"),
        999,
        "FALSE",
        "FALSE",
    ),
    (
        2,
        SECOND_NIGHT,
        "c2",
        REUSED_PHONE,
        at("2021-01-04 09:00:00"),
        500,
        "FALSE",
        "FALSE",
    ),
    (
        3,
        SECOND_NIGHT,
        "c2",
        CHURNED_PHONE,
        at("2021-06-04 09:00:00"),
        120,
        "FALSE",
        "TRUE",
    ),
    (
        3,
        SECOND_NIGHT,
        "c2",
        CHURNED_PHONE,
        at("2021-06-04 09:00:00"),
        120,
        "FALSE",
        "TRUE",
    ),
    (
        4,
        FIRST_NIGHT,
        "both",
        CHURNED_PHONE,
        at("2021-02-03 10:00:00"),
        180,
        "FALSE",
        "FALSE",
    ),
    (
        5,
        FIRST_NIGHT,
        "v4",
        NO_AREA_PHONE,
        at("2021-01-19 21:59:59"),
        60,
        "FALSE",
        "TRUE",
    ),
    (6, FIRST_NIGHT, "c18", SHORT, None, 60, "FALSE", "FALSE"),
    (
        7,
        FIRST_NIGHT,
        "new",
        INACTIVE_PHONE,
        at("2021-03-01 12:00:00"),
        60,
        "FALSE",
        "FALSE",
    ),
    (8, FIRST_NIGHT, "c3", None, at("2021-01-09 16:59:59"), 60, "FALSE", "FALSE"),
]

CONTRACT_UPDATES = [
    (
        5,
        at("2021-05-02 10:00:00"),
        False,
        REUSED_PHONE,
        None,
        2,
        "B",
        on("2001-01-01"),
        None,
    ),
    (4, at("2021-05-02 10:00:00"), True, REUSED_PHONE, None, None, None, None, None),
    (9, at("2021-03-28 01:30:00"), False, REUSED_PHONE, None, 3, "A", None, "pending"),
    (6, at("2021-07-03 10:00:00"), True, CHURNED_PHONE, None, None, None, None, None),
    (6, at("2021-07-03 10:00:00"), True, CHURNED_PHONE, None, None, None, None, None),
    (1, at("2021-04-30 10:00:00"), False, CHURNED_PHONE, None, 1, "A", None, ""),
    (2, at("2021-06-01 00:00:00"), False, CHURNED_PHONE, None, 3, "A", None, ""),
    (
        7,
        at("2021-05-04 10:00:00"),
        False,
        "01 999",
        on("1999-09-09"),
        1,
        "A",
        on("2021-05-04"),
        None,
    ),
    (8, at("2021-05-04 10:00:00"), True, "01 888", None, None, None, None, None),
]

# Maps each raw CSV line to its expected parse status.
CALL_LINES = {
    "a,01 2,2021-03-28 01:30:00,60,FALSE,TRUE": "ok",
    '"a ""b"", c"," 01 ","2021-01-01 00:00:00","-007","",': "ok",
    '"line\nbreak",,,,,""""': "ok",
    "a,,,-2147483648,,": "ok",
    f'"{"y" * 50_000}",,,,,': "ok",
    "": "bad_shape",
    "a,b,,,": "bad_shape",
    "a,b,,,,,": "bad_shape",
    'a"b,,,,,': "bad_shape",
    '"a"b,,,,,': "bad_shape",
    'a, "b",,,,': "bad_shape",
    '"' + 'x""' * 20_000 + ",,,,,": "bad_shape",
    "a;b;c;d;e;f": "bad_shape",
    ",01 2,never,long,,": "missing_id",
    '"",,,,,': "missing_id",
    "connection.id,phone.number,call.time,duration,is.international,is.roaming": "bad_time",
    "a,,2021-02-30 10:00:00,,,": "bad_time",
    "a,,2021-01-01 24:00:00,,,": "bad_time",
    "a,,2021-01-01 23:59:60,,,": "bad_time",
    "a,,2021-01-01T10:00:00,,,": "bad_time",
    "a,,2021-01-01 10:00:00\n,,,": "bad_time",
    "a,,0000-01-01 10:00:00,,,": "bad_time",
    "a,,,2147483648,,": "bad_duration",
    "a,,,+5,,": "bad_duration",
    "a,,, 5,,": "bad_duration",
    "a,,,1.0,,": "bad_duration",
    "a,,,٣,,": "bad_duration",
}

# Per-minute prices for plans 1 to 4, keyed by call type. Plan 4 has no roaming rate.
_PRICES = {
    1: ["0.09", "0.12", "0.15", "0.01"],
    2: ["0.08", "0.03", "0.08", "0.01"],
    3: ["0.30", "0.26", "0.14", "0.50"],
    4: ["0.60", "0.60", "0.37"],
    5: ["0.10", "0.10", "0.05", "0.01"],
    6: ["0.00", "0.00", "0.00", "0.04"],
}

LOOKUP_TABLES = {
    "call_rates": [
        (call_type, plan_id, Decimal(price))
        for call_type, prices in _PRICES.items()
        for plan_id, price in enumerate(prices, start=1)
    ],
    "contract_plans": [
        (1, "Basic"),
        (2, 'Night "Owl", old'),
        (3, "World"),
        (4, "Home"),
        (5, "Unused"),
    ],
    "rate_types": list(
        enumerate(["day", "night", "abroad", "travel", "box", "desk"], start=1)
    ),
    "phone_codes": [
        (1, "Capital", "Eastshire"),
        (21, "Harbour", "O'Shire"),
        (40, "Lakeside", "Midshire"),
        (402, "Harbour", "Highshire"),
        (52, "Quay", "Westshire"),
        (529, "Isle", None),
    ],
    "nrs_descriptor": [
        ("A", "Owners", None),
        ("B", "Managers", "Lead teams"),
        ("C1", "Clerks", "Keep books"),
    ],
}

TABLES = {
    "calls": CALLS,
    "voicemails": VOICEMAILS,
    "customer_service": CUSTOMER_SERVICE,
    "customers": CUSTOMERS,
    "late_calls": LATE_CALLS,
    "contract_updates": CONTRACT_UPDATES,
    "call_file_lines": [
        ("header-only.csv", 1, "connection.id"),
        ("calls.csv", 1, "a,,,,,"),
        *(
            ("calls.csv", line_number, line)
            for line_number, line in enumerate(CALL_LINES, start=2)
        ),
    ],
    **LOOKUP_TABLES,
}
