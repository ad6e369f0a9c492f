"""Registry of reports that can be built from an end-of-day snapshot of the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit, to_date

from vaultloom.functions.years import year_range
from vaultloom.jobs.warehouse import Warehouse
from vaultloom.marts import customers, finance, histories, support, traffic, vault_views
from vaultloom.plans.layouts import WAREHOUSE_YEARS
from vaultloom.plans.telecom import SAT_USER
from vaultloom.sources.feeds import EVENT_FEEDS, FEEDS


@dataclass(frozen=True)
class WarehouseSnapshot:
    """A point-in-time view of the warehouse as of the end of `day`.

    Excludes rows dated after `day` and loads made after the midnight that ends it.
    """

    warehouse: Warehouse
    day: date

    def feed(self, name: str) -> DataFrame:
        """Read an ODS table as of the snapshot date."""
        df = self.warehouse.ods.read(name, year_range(1, self.day.year))
        return df.where(to_date(FEEDS[name].typed_row_date) <= self.day)

    def feed_once(self, name: str) -> DataFrame:
        """Deduplicate `feed`, treating rows with identical typed values as redeliveries."""
        return self.feed(name).distinct()

    def read(self, table: str) -> DataFrame:
        """Read a vault table as of the snapshot date."""
        cutoff = date_add(lit(self.day), 1).cast("timestamp")
        return self.warehouse.vault.read(table).where(col("load_date") <= cutoff)

    @property
    def new_years(self) -> range:
        """The years whose scheduled load (1 January, 00:00) could have run by the snapshot."""
        last_year = self.day.year + ((self.day.month, self.day.day) == (12, 31))
        return range(WAREHOUSE_YEARS[0] + 1, max(last_year, WAREHOUSE_YEARS[0] + 1) + 1)


REPORTS: dict[str, Callable[[WarehouseSnapshot], DataFrame]] = {
    "balances": lambda snapshot: finance.user_balances(
        snapshot.feed_once("billing"), snapshot.feed_once("payment")
    ),
    "receivables": lambda snapshot: finance.receivables_aging(
        snapshot.feed_once("billing"), snapshot.feed_once("payment"), snapshot.day
    ),
    "segments": lambda snapshot: customers.yearly_segment_summary(
        {name: snapshot.feed(name) for name in EVENT_FEEDS}, snapshot.feed("mdm")
    ),
    "same-customers": lambda snapshot: customers.same_as_groups(
        snapshot.feed("payment")
    ),
    "traffic-rollup": lambda snapshot: traffic.traffic_rollup(snapshot.feed("traffic")),
    "top-users": lambda snapshot: traffic.top_users(
        snapshot.feed("traffic"), snapshot.feed("mdm")
    ),
    "tariff-traffic": lambda snapshot: traffic.traffic_by_tariff(
        snapshot.feed("traffic"), snapshot.feed("billing")
    ),
    "sessions": lambda snapshot: traffic.traffic_sessions(snapshot.feed("traffic")),
    "ticket-times": lambda snapshot: support.issue_resolution(
        snapshot.feed_once("issue")
    ),
    "ticket-traffic": lambda snapshot: support.traffic_during_issues(
        snapshot.feed("issue"), snapshot.feed("traffic")
    ),
    "address-history": lambda snapshot: histories.address_history(
        snapshot.feed("traffic")
    ),
    "service-spans": lambda snapshot: histories.service_spans(snapshot.feed("issue")),
    "phone-history": lambda snapshot: vault_views.with_load_end_date(
        snapshot.read(SAT_USER.table), SAT_USER.parent
    ),
    "current-users": vault_views.current_users,
    "account-services": vault_views.account_service_bridge,
    "point-in-time": lambda snapshot: vault_views.user_point_in_time(
        snapshot, snapshot.new_years
    ),
}
