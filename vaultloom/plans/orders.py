"""Data Vault model for retail orders. Use it as a template when declaring your own model."""

from vaultloom.plans.model import Hub, Link, Satellite, Stage, VaultModel
from vaultloom.sources.feeds import Source

ORDERS = Source(
    table="orders",
    schema="o_custkey bigint, o_orderstatus string, o_orderdate timestamp, o_orderpriority string",
)

ORDER_STAGE = Stage(
    name="orders",
    schema=ORDERS.schema,
    row_date="o_orderdate",
    record_source="orders",
    entities={"customer": "o_custkey", "priority": "o_orderpriority"},
    hashes={
        "customer_priority_pk": ("o_custkey", "o_orderpriority"),
        "status_hashdiff": ("o_custkey", "o_orderstatus"),
    },
)

ORDER_MODEL = VaultModel(
    stages=(ORDER_STAGE,),
    hubs=(
        Hub("hub_customer", "customer", ("orders",)),
        Hub("hub_priority", "priority", ("orders",)),
    ),
    links=(
        Link(
            table="link_customer_priority",
            stage="orders",
            key="customer_priority_pk",
            entities=("customer", "priority"),
        ),
    ),
    satellites=(
        Satellite(
            table="sat_customer_status",
            stage="orders",
            parent="customer_pk",
            hashdiff="status_hashdiff",
            attributes=("o_orderstatus", "o_orderdate"),
        ),
    ),
)
