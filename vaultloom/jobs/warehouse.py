"""The telecom warehouse: five ODS tables and the vault that is loaded from them."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from vaultloom.functions.years import Years
from vaultloom.jobs.loads import Load, validate_all_rows_loaded
from vaultloom.jobs.ods import Ods, build_ods_inputs, build_ods_rows
from vaultloom.jobs.vault import StopCheck, Vault
from vaultloom.operators.frames import empty_frame, get_spark_session, union_by_name
from vaultloom.plans.layouts import WAREHOUSE_YEARS
from vaultloom.plans.model import Stage, VaultModel
from vaultloom.plans.telecom import PAYMENT_MODEL, WAREHOUSE_MODEL
from vaultloom.session import map_concurrently, materialize
from vaultloom.sources.feeds import FEEDS, Inputs
from vaultloom.storage.catalog import ensure_schema_location


class Warehouse:
    """The ODS and vault tables, stored under `root` and registered in `schema` if it is given."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: VaultModel = WAREHOUSE_MODEL,
        should_stop: StopCheck | None = None,
        schema: str | None = None,
    ) -> None:
        self.ods = Ods(spark, root, schema)
        self.vault = Vault(spark, root, model, should_stop, schema)

    @classmethod
    def in_schema(
        cls, spark: SparkSession, schema: str, model: VaultModel = WAREHOUSE_MODEL
    ) -> Warehouse:
        """Return a warehouse registered in a catalog schema and stored at its location."""
        return cls(spark, ensure_schema_location(spark, schema), model, schema=schema)

    def load_year(
        self, inputs: Inputs, year: int, load_time: datetime | None = None
    ) -> None:
        """Reload one ODS year, stage it, and append to the hubs, links and satellites."""
        self.load(inputs, range(year, year + 1), load_time)

    def load(
        self,
        inputs: Inputs,
        years: range = WAREHOUSE_YEARS,
        load_time: datetime | None = None,
    ) -> None:
        """Load a range of years from the raw inputs. See `Vault.load` for details.

        An ODS partition is not reloaded once a vault table has committed this load from it. A retry
        therefore sees the same rows as the interrupted run, and no link references a key that is
        missing from its hub.
        """
        model = self.vault.model
        load = Load.of(years, load_time)
        finished_loads = self.vault.finished_loads()
        loaded_years = {
            name: load.done_by(loads) for name, loads in finished_loads.items()
        }

        def reload_unconsumed_years(feed: str) -> None:
            consumed_years = set().union(
                *(loaded_years[table.table] for table in model.fed_by(feed))
            )
            if unconsumed_years := set(years) - consumed_years:
                self.ods.reload({feed: inputs[feed]}, unconsumed_years)

        map_concurrently(self.ods.spark, reload_unconsumed_years, model.stage_names)
        self.vault.load(self.ods_tables(), years, load_time)
        if completed_years := set(years).intersection(*loaded_years.values()):
            source_counts = self.vault.count_rows(
                build_ods_inputs(inputs, completed_years), completed_years
            )
            validate_all_rows_loaded(
                sum(source_counts.values(), Counter()), chain(*finished_loads.values())
            )

    def refill(
        self, inputs: Inputs, years: range, load_time: datetime | None = None
    ) -> None:
        """Backfill `years` in the ODS from the current inputs, even if they are already loaded.

        With a `load_time`, those years are then loaded into the vault as a new load. An interrupted
        backfill can be safely retried. If only some vault tables have committed its load by then,
        the ODS partition is left unchanged so that the remaining tables see the same rows.
        """
        load = Load.of(years, load_time)
        finished_loads = self.vault.finished_loads()
        loaded_years = (
            [load.done_by(loads) for loads in finished_loads.values()]
            if load_time
            else []
        )
        in_progress_years = set().union(*loaded_years) - set(years).intersection(
            *loaded_years
        )
        if reloadable_years := set(years) - in_progress_years:
            self.ods.reload(
                {feed: inputs[feed] for feed in self.vault.model.stage_names},
                reloadable_years,
            )
        if load_time:
            self.vault.load(self.ods_tables(), years, load_time)

    def ods_tables(self) -> Inputs:
        """Read the ODS table of each feed that the vault is loaded from."""
        return {feed: self.ods.read(feed) for feed in self.vault.model.stage_names}

    def register_views(self) -> None:
        """Register a temporary view over the current snapshot of each table."""
        for feed, df in self.ods_tables().items():
            df.createOrReplaceTempView(f"ods_{feed}")
        for table in self.vault.tables:
            self.vault.read(table).createOrReplaceTempView(table)


def open_payment_vault(
    spark: SparkSession, root: str, should_stop: StopCheck | None = None
) -> Vault:
    """Open the payment-only vault, stored separately because it reuses warehouse table names."""
    return Vault(spark, f"{root}/payment_vault", PAYMENT_MODEL, should_stop)


def materialize_typed_inputs(
    model: VaultModel, inputs: Inputs, years: Years, by_year: bool = False
) -> Inputs:
    """Materialize typed sources for a vault without an ODS, for reuse across the passes of a load.

    Only the columns that `model` uses are stored, and the others are null. A feed with no text to
    parse is cheaper to reread than to materialize, unless its years are loaded one at a time. In
    that case, `by_year` materializes every feed partitioned by year, so that each load reads only
    its own partition.
    """
    spark = get_spark_session(inputs)

    def prepare_source(spec: Stage) -> DataFrame:
        typed_df = build_ods_rows(spec.name, inputs[spec.name], years)
        if not (by_year or FEEDS[spec.name].parses_text):
            return typed_df
        columns = [*model.used_columns(spec.name), "year"]
        materialized_df = materialize(
            typed_df.select(columns), ["year"] if by_year else []
        )
        return union_by_name([materialized_df, empty_frame(spark, spec.schema)])

    return dict(
        zip(model.stage_names, map_concurrently(spark, prepare_source, model.stages))
    )
