"""Data quality expectations for the telecom data."""

from __future__ import annotations

from vaultloom.quality import checks
from vaultloom.quality.checks import Check

# Expected values for each code column.
PAY_DOC_TYPES = ("MASTER", "MIR", "VISA")
TARIFFS = ("Gigabyte", "Maxi", "Megabyte", "Mini")
ISSUE_TITLES = ("Connect", "Disconnect", "Setup Environment")
DEVICE_IDS = ("d001", "d002", "d003", "d004", "d005", "d006", "d007", "d008", "d009")

# Maps each code column to its feed and expected values.
CODE_COLUMNS = {
    "pay_doc_type": ("payment", PAY_DOC_TYPES),
    "tariff": ("billing", TARIFFS),
    "title": ("issue", ISSUE_TITLES),
    "device_id": ("traffic", DEVICE_IDS),
}

# Expected columns of each ODS table, in order. The first column is the user ID.
TABLE_COLUMNS = {
    "payment": "user_id pay_doc_type pay_doc_num account phone billing_period pay_date sum".split(),
    "billing": "user_id billing_period service tariff sum created_at".split(),
    "issue": "user_id start_time end_time service description title".split(),
    "traffic": "user_id event device_id device_ip_addr bytes_sent bytes_received".split(),
    "mdm": "id legal_type district registered_at billing_mode is_vip".split(),
}

# Inclusive bounds.
PAY_DATE_BOUNDS = ("2013-01-01 00:00:00", "2020-12-31 00:00:00")
EVENT_TIME_BOUNDS = ("2013-01-01 00:00:00", "2020-12-31 23:59:59.999999")
REGISTRATION_BOUNDS = ("2010-01-01 00:00:00", "2020-12-31 23:59:59.999999")
USER_ID_BOUNDS = (1, 999_999_999_999_999_999)
SHORT_USER_ID_BOUNDS = (1, 2_147_483_647)
BILLING_PERIOD_COUNT_BOUNDS = (1, 500)
LOW_CARDINALITY_BOUNDS = (1, 20)
TYPICAL_AMOUNT_BOUNDS = (100, 1000)
YEARLY_AMOUNT_BOUNDS = (300, 700)

AMOUNT_CHECKS = (
    checks.mean_between("sum", *TYPICAL_AMOUNT_BOUNDS),
    checks.median_between("sum", *TYPICAL_AMOUNT_BOUNDS),
)

_COLUMN_CHECKS = {
    "payment": (
        checks.distinct_count("billing_period", *BILLING_PERIOD_COUNT_BOUNDS),
        checks.value_set("pay_doc_type", PAY_DOC_TYPES),
        checks.values_between("pay_date", *PAY_DATE_BOUNDS, as_times=True),
        *AMOUNT_CHECKS,
    ),
    "billing": (
        checks.distinct_count("billing_period", *BILLING_PERIOD_COUNT_BOUNDS),
        checks.value_set("tariff", TARIFFS),
        checks.values_between("created_at", *EVENT_TIME_BOUNDS, as_times=True),
        *AMOUNT_CHECKS,
    ),
    "issue": (
        checks.distinct_count("service", *LOW_CARDINALITY_BOUNDS),
        checks.value_set("title", ISSUE_TITLES),
        checks.values_between("start_time", *EVENT_TIME_BOUNDS, as_times=True),
    ),
    "traffic": (
        checks.distinct_count("device_id", *LOW_CARDINALITY_BOUNDS),
        checks.value_set("device_id", DEVICE_IDS),
        checks.values_between("event", *EVENT_TIME_BOUNDS, as_times=True),
    ),
    "mdm": (
        checks.distinct_count("district", *LOW_CARDINALITY_BOUNDS),
        checks.values_between("registered_at", *REGISTRATION_BOUNDS, as_times=True),
    ),
}


def ods_suite(
    feed: str, expected_row_count: int, user_id_bounds: tuple[int, int] = USER_ID_BOUNDS
) -> list[Check]:
    """Build the checks for a feed's ODS table, assuming its `year` column has been dropped."""
    columns = TABLE_COLUMNS[feed]
    return [
        checks.row_count(expected_row_count),
        checks.column_count(len(columns)),
        checks.column_order(columns),
        checks.not_null(columns[0]),
        checks.min_between(columns[0], *user_id_bounds),
        checks.max_between(columns[0], *user_id_bounds),
        *_COLUMN_CHECKS[feed],
    ]
