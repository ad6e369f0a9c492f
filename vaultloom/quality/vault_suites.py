"""Declarative check suites for stored vault tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vaultloom.functions.hashing import normalize
from vaultloom.jobs.vault import Vault
from vaultloom.operators.frames import union_with_label
from vaultloom.plans import telecom
from vaultloom.plans.model import Hub, VaultModel
from vaultloom.quality import checks, expectations
from vaultloom.quality.checks import Check, run_checks
from vaultloom.session import checkpoint, map_concurrently, small_tasks


@dataclass(frozen=True)
class CheckSuite:
    """A table's `checks`, and the column transforms (`read_as`) to apply before running them."""

    checks: Sequence[Check] = ()
    read_as: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)


def build_model_suites(
    model: VaultModel, extras: Mapping[str, CheckSuite]
) -> dict[str, CheckSuite]:
    """Build each table's suite from the checks derived from `model`, followed by its `extras`."""
    suites = {}
    for name, table in model.tables.items():
        extra_suite = extras.get(name, CheckSuite())
        model_checks = [
            checks.column_count(len(table.columns)),
            checks.column_order(table.columns),
            checks.not_null(table.columns[0]),
            *([checks.all_distinct(table.key)] if isinstance(table, Hub) else []),
        ]
        suites[name] = CheckSuite(
            [*model_checks, *extra_suite.checks], extra_suite.read_as
        )
    return suites


def check_vault(vault: Vault, suites: Mapping[str, CheckSuite]) -> DataFrame:
    """Run all `suites` and return a combined report.

    Each table's row count is also checked against the number of rows its loads inserted. The
    checks run eagerly, with enough tasks even if every stored row has a unique value.
    """

    def check_table(name: str) -> DataFrame:
        table, suite = vault.tables[name], suites[name]
        df = table.read_as_stored()
        exprs = {
            column: transform(column) for column, transform in suite.read_as.items()
        }
        df = df.withColumns(
            {column: exprs[column] for column in exprs.keys() & df.columns}
        )
        return run_checks(df, [checks.row_count(table.rows_added()), *suite.checks])

    with small_tasks(vault.spark, vault.most_rows(suites)):
        reports = zip(suites, map_concurrently(vault.spark, check_table, suites))
        return checkpoint(union_with_label("table_name", dict(reports)))


def _code_hub_suite(hub: Hub, codes: Sequence[str]) -> CheckSuite:
    """Build a suite that checks a hub's business keys against the expected `codes`.

    A hub keeps the first spelling it loads, so codes are normalized as they are for hashing.
    """
    value_set_check = checks.value_set(
        hub.business_key, [code.upper() for code in codes]
    )
    return CheckSuite([value_set_check], {hub.business_key: normalize})


_PAY_DATE_RANGE_CHECK = checks.values_between(
    "effective_from", *expectations.PAY_DATE_BOUNDS, as_times=True
)

WAREHOUSE_SUITES = build_model_suites(
    telecom.WAREHOUSE_MODEL,
    {
        telecom.HUB_USER.table: CheckSuite(
            [
                checks.min_between("user_key", *expectations.USER_ID_BOUNDS),
                checks.max_between("user_key", *expectations.USER_ID_BOUNDS),
            ],
            {"user_key": lambda column: col(column).try_cast("bigint")},
        ),
        telecom.HUB_PAY_DOC_TYPE.table: _code_hub_suite(
            telecom.HUB_PAY_DOC_TYPE, expectations.PAY_DOC_TYPES
        ),
        telecom.HUB_TARIFF.table: _code_hub_suite(
            telecom.HUB_TARIFF, expectations.TARIFFS
        ),
        telecom.HUB_DEVICE.table: _code_hub_suite(
            telecom.HUB_DEVICE, expectations.DEVICE_IDS
        ),
        telecom.LINK_PAYMENT.table: CheckSuite(
            [_PAY_DATE_RANGE_CHECK, *expectations.AMOUNT_CHECKS]
        ),
        telecom.LINK_BILLING.table: CheckSuite(expectations.AMOUNT_CHECKS),
        telecom.SAT_USER.table: CheckSuite([_PAY_DATE_RANGE_CHECK]),
        telecom.SAT_PAY.table: CheckSuite([_PAY_DATE_RANGE_CHECK]),
        telecom.SAT_SERVICE.table: CheckSuite(
            [checks.value_set("title", expectations.ISSUE_TITLES)]
        ),
    },
)
