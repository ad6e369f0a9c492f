"""Data Vault models for the telecom warehouse."""

from dataclasses import replace

from vaultloom.plans.layouts import ODS_COLUMNS
from vaultloom.plans.model import Hub, Link, Satellite, Stage, VaultModel

PAYMENT_STAGE = Stage(
    name="payment",
    schema=ODS_COLUMNS["payment"],
    row_date="pay_date",
    record_source="payment - data lake",
    entities={
        "user": "user_id",
        "account": "account",
        "billing_period": "billing_period",
        "pay_doc_type": "pay_doc_type",
    },
    hashes={
        "pay_pk": ("user_id", "billing_period", "pay_doc_type"),
        "user_account_pk": ("user_id", "account"),
        "user_hashdiff": ("user_id", "phone"),
        "pay_hashdiff": ("pay_doc_type", "pay_doc_num", "sum"),
    },
    effective_from="pay_date",
)

BILLING_STAGE = Stage(
    name="billing",
    schema=ODS_COLUMNS["billing"],
    row_date="created_at",
    record_source="billing - data lake",
    entities={
        "user": "user_id",
        "billing_period": "billing_period",
        "service": "service",
        "tariff": "tariff",
    },
    hashes={
        "user_billing_period_service_tariff_pk": (
            "user_id",
            "billing_period",
            "service",
            "tariff",
        ),
    },
    effective_from="created_at",
)

ISSUE_STAGE = Stage(
    name="issue",
    schema=ODS_COLUMNS["issue"],
    row_date="start_time",
    record_source="issue - data lake",
    entities={"user": "user_id", "service": "service"},
    hashes={
        "user_service_pk": ("user_id", "service"),
        "service_hashdiff": ("user_id", "service", "description", "title"),
    },
)

TRAFFIC_STAGE = Stage(
    name="traffic",
    schema=ODS_COLUMNS["traffic"],
    row_date="event",
    record_source="traffic - data lake",
    entities={"user": "user_id", "device_id": "device_id"},
    hashes={
        "user_device_pk": ("user_id", "device_id"),
        "device_hashdiff": ("user_id", "device_id", "device_ip_addr"),
    },
    effective_from="event",
)

MASTER_ATTRIBUTES = (
    "legal_type",
    "district",
    "registered_at",
    "billing_mode",
    "is_vip",
)

MASTER_STAGE = Stage(
    name="mdm",
    schema=ODS_COLUMNS["mdm"],
    row_date="registered_at",
    record_source="mdm",
    entities={"user": "id"},
    hashes={"mdm_hashdiff": ("id", *MASTER_ATTRIBUTES)},
)

HUB_USER = Hub(
    "dds_hub_user", "user", ("payment", "billing", "issue", "traffic", "mdm")
)
HUB_ACCOUNT = Hub("dds_hub_account", "account", ("payment",))
HUB_PAY_DOC_TYPE = Hub("dds_hub_pay_doc_type", "pay_doc_type", ("payment",))
HUB_BILLING_PERIOD = Hub(
    "dds_hub_billing_period", "billing_period", ("payment", "billing")
)
HUB_SERVICE = Hub("dds_hub_service", "service", ("billing", "issue"))
HUB_TARIFF = Hub("dds_hub_tariff", "tariff", ("billing",))
HUB_DEVICE = Hub("dds_hub_device_id", "device_id", ("traffic",))

LINK_PAYMENT = Link(
    table="dds_link_payment",
    stage="payment",
    key="pay_pk",
    entities=("user", "billing_period", "pay_doc_type"),
    facts=("effective_from", "load_date", "sum"),
)
LINK_USER_ACCOUNT = Link(
    table="dds_link_user_account",
    stage="payment",
    key="user_account_pk",
    entities=("user", "account"),
)
LINK_BILLING = Link(
    table="dds_link_user_billing_period_service_tariff",
    stage="billing",
    key="user_billing_period_service_tariff_pk",
    entities=("user", "billing_period", "service", "tariff"),
    facts=("effective_from", "load_date", "sum"),
)
LINK_USER_SERVICE = Link(
    table="dds_link_user_service",
    stage="issue",
    key="user_service_pk",
    entities=("user", "service"),
    facts=("start_time", "end_time"),
)
LINK_USER_DEVICE = Link(
    table="dds_link_user_device",
    stage="traffic",
    key="user_device_pk",
    entities=("user", "device_id"),
    facts=("effective_from", "bytes_sent", "bytes_received"),
)

SAT_USER = Satellite(
    table="dds_sat_user_details",
    stage="payment",
    parent="user_pk",
    hashdiff="user_hashdiff",
    attributes=("phone", "effective_from"),
)
SAT_PAY = Satellite(
    table="dds_sat_pay_details",
    stage="payment",
    parent="user_pk",
    related_keys=("pay_doc_type_pk",),
    hashdiff="pay_hashdiff",
    attributes=("pay_doc_num", "effective_from"),
)
SAT_SERVICE = Satellite(
    table="dds_sat_service_details",
    stage="issue",
    parent="user_service_pk",
    related_keys=("user_pk", "service_pk"),
    hashdiff="service_hashdiff",
    attributes=("description", "title", "start_time", "end_time"),
)
SAT_DEVICE = Satellite(
    table="dds_sat_device_details",
    stage="traffic",
    parent="device_id_pk",
    hashdiff="device_hashdiff",
    attributes=("device_ip_addr", "effective_from"),
)
SAT_MASTER = Satellite(
    table="dds_sat_mdm_details",
    stage="mdm",
    parent="user_pk",
    hashdiff="mdm_hashdiff",
    attributes=MASTER_ATTRIBUTES,
)

WAREHOUSE_MODEL = VaultModel(
    stages=(PAYMENT_STAGE, BILLING_STAGE, ISSUE_STAGE, TRAFFIC_STAGE, MASTER_STAGE),
    hubs=(
        HUB_USER,
        HUB_ACCOUNT,
        HUB_PAY_DOC_TYPE,
        HUB_BILLING_PERIOD,
        HUB_SERVICE,
        HUB_TARIFF,
        HUB_DEVICE,
    ),
    links=(
        LINK_PAYMENT,
        LINK_USER_ACCOUNT,
        LINK_BILLING,
        LINK_USER_SERVICE,
        LINK_USER_DEVICE,
    ),
    satellites=(SAT_USER, SAT_PAY, SAT_SERVICE, SAT_DEVICE, SAT_MASTER),
)

# Built from the payment feed only, with the amount stored in the satellite instead of the link.
PAYMENT_MODEL = VaultModel(
    stages=(PAYMENT_STAGE,),
    hubs=tuple(
        replace(hub, stages=("payment",))
        for hub in (HUB_USER, HUB_ACCOUNT, HUB_PAY_DOC_TYPE, HUB_BILLING_PERIOD)
    ),
    links=(replace(LINK_PAYMENT, facts=("effective_from",)), LINK_USER_ACCOUNT),
    satellites=(
        SAT_USER,
        replace(SAT_PAY, attributes=("pay_doc_num", "sum", "effective_from")),
    ),
)
