"""Schemas of the typed tables, by feed, and the start year of each load schedule."""

from vaultloom.functions.years import year_range
from vaultloom.sources.feeds import MASTER

LAKE_YEARS = year_range(2012)
WAREHOUSE_YEARS = year_range(2010)
PAYMENT_VAULT_YEARS = year_range(2012)
LAUNCH_YEARS = year_range(2005)

_TRAFFIC_COLUMNS = """user_id bigint, event timestamp, device_id string, device_ip_addr string,
    bytes_sent bigint, bytes_received bigint"""

# The lake stores integer amounts and event times with millisecond precision.
LAKE_COLUMNS = {
    "payment": """user_id bigint, pay_doc_type string, pay_doc_num bigint, account string,
        phone string, billing_period string, pay_date date, sum int""",
    "billing": """user_id bigint, billing_period string, service string, tariff string, sum int,
        created_at date""",
    "issue": """user_id bigint, start_time timestamp, end_time timestamp, title string,
        description string, service string""",
    "traffic": _TRAFFIC_COLUMNS,
}

USER_TRAFFIC_COLUMNS = """user_id bigint, max_received bigint, min_received bigint,
    avg_received double"""

# The warehouse's operational data store (ODS) holds decimal amounts and event times with second
# precision.
ODS_COLUMNS = {
    "payment": """user_id bigint, pay_doc_type string, pay_doc_num bigint, account string,
        phone string, billing_period string, pay_date date, sum decimal(18,2)""",
    "billing": """user_id bigint, billing_period string, service string, tariff string,
        sum decimal(18,2), created_at date""",
    "issue": """user_id bigint, start_time timestamp, end_time timestamp, service string,
        description string, title string""",
    "traffic": _TRAFFIC_COLUMNS,
    "mdm": MASTER.schema,
}
