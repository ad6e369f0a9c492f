"""Load any declared Data Vault model from typed source rows."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager
from datetime import datetime
from itertools import chain, groupby

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vaultloom.functions.years import Years
from vaultloom.jobs.loads import Load, count_loads_after, validate_all_rows_loaded
from vaultloom.operators.deltas import delta_index, table_delta, filter_by_staged_keys
from vaultloom.operators.frames import empty_frame, union_with_label
from vaultloom.operators.satellite_replay import plan_replay_sweeps
from vaultloom.operators.staging import (
    published,
    row_year,
    filter_by_years,
    scheduled_load_date,
    stage,
)
from vaultloom.plans.model import Satellite, VaultModel, VaultTable
from vaultloom.session import (
    MAX_BROADCAST_ROWS,
    map_concurrently,
    configure_session,
    small_tasks,
)
from vaultloom.storage.append_table import FILE_BYTES, AppendTable
from vaultloom.storage.folders import read_json_sidecar, write_json_sidecar

log = logging.getLogger(__name__)

Sources = Mapping[str, DataFrame]
StopCheck = Callable[[str], bool]


class LoadStoppedError(RuntimeError):
    """Raised when a load is stopped on request. Rerun it with the same arguments to resume."""


class Vault:
    """The Data Vault tables of `model`, stored under `root`.

    Each load is committed to each table exactly once, so an interrupted run can be safely
    retried. `should_stop` is called before each table is written, and lets a caller stop a run
    between tables, for example when a maintenance window closes. If `schema` is given, the tables
    are registered in that catalog schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: VaultModel,
        should_stop: StopCheck | None = None,
        schema: str | None = None,
    ) -> None:
        model.validate()
        self.spark = configure_session(spark)
        self.model = model
        self.should_stop = should_stop
        self.tables = {
            name: AppendTable(
                spark,
                f"{root}/{name}",
                model.schema_of(table),
                index=delta_index(table),
                name=schema and f"{schema}.{name}",
            )
            for name, table in model.tables.items()
        }
        self._runs_path = f"{root}/_notes/scheduled_runs.json"

    def read(self, table: str) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has not been written yet."""
        return self.tables[table].read()

    def most_rows(self, tables: Iterable[str]) -> int:
        """Return the largest row count among `tables`, using the counts recorded at load time."""
        return max((self.tables[name].rows_added() for name in tables), default=0)

    def load_year(
        self, sources: Sources, year: int, load_time: datetime | None = None
    ) -> None:
        """Load one year. Rerunning it with a later `load_time` is a new load, not a retry."""
        self.load(sources, range(year, year + 1), load_time)

    def load(
        self, sources: Sources, years: range, load_time: datetime | None = None
    ) -> None:
        """Load `years` from each stage's typed rows.

        Without `load_time`, the result is the same as running the scheduled yearly loads. With
        it, all the years form a single load.

        A year counts as loaded only if it has rows. A previously empty year is backfilled once it
        is run with data, even if later years are already loaded: its satellite rows are compared
        with the preceding history, and existing rows are not modified. Rows are never silently
        skipped. If a completed year has new rows, the other years are loaded and then
        `UnloadedRowsError` is raised.
        """
        self.model.validate_sources(sources)
        stage_counts = self.count_rows(sources, years)
        load = Load.of(years, load_time, sum(stage_counts.values(), Counter()))
        finished_loads = self.finished_loads()
        runs = self._scheduled_runs()
        pending_loads = self._pending(load, finished_loads, runs)
        if not Load.of(years, load_time).time and [years[0], years[-1]] not in runs:
            write_json_sidecar(
                self.spark, self._runs_path, [*runs, [years[0], years[-1]]]
            )

        with published(self._staged(sources, load), years) as views:

            def compute_delta(table: VaultTable) -> DataFrame:
                remainder = pending_loads[table.table]
                table_counts = sum(
                    (stage_counts[name] for name in table.stages), Counter()
                )
                rows_by_year = {
                    year: table_counts[year]
                    for year in remainder.taken
                    if table_counts[year]
                }
                staged = (
                    views
                    if remainder.taken == load.taken
                    else self._narrow(views, remainder.taken)
                )
                table_load = Load(years, load.time, rows_by_year)
                return self._delta(
                    table, staged, table_load, finished_loads[table.table]
                )

            commit_info = {
                name: (remainder.label, remainder.note)
                for name, remainder in pending_loads.items()
            }
            with self._load_tasks(
                pending_loads, max(counts.total() for counts in stage_counts.values())
            ):
                self._append_by_layer(commit_info, compute_delta)
        for name in self.tables.keys() - pending_loads.keys():
            self.tables[name].publish()
        validate_all_rows_loaded(
            load.rows, chain(pending_loads.values(), *finished_loads.values())
        )

    def load_batch(
        self, sources: Sources, label: str, load_time: datetime, row_count: int
    ) -> None:
        """Load a batch of `row_count` rows from any years, skipping tables that have `label`.

        Batch directories are periodically compacted and indexed by key.
        """
        self.model.validate_sources(sources)
        staged = {
            s.name: stage(sources[s.name], s, load_time) for s in self.model.stages
        }
        can_broadcast = row_count <= MAX_BROADCAST_ROWS.of(self.spark)

        def compute_delta(table: VaultTable) -> DataFrame:
            self.tables[table.table].limit_folders()
            existing_df = self.tables[table.table].read_index()
            if can_broadcast and not isinstance(table, Satellite):
                existing_df = filter_by_staged_keys(
                    table, staged, existing_df, broadcast=True
                )
            return table_delta(self.model, table, staged, existing_df)

        pending_tables = [
            name for name, table in self.tables.items() if not table.has(label)
        ]
        with self._load_tasks(pending_tables, row_count):
            self._append_by_layer(
                dict.fromkeys(pending_tables, (label, None)), compute_delta
            )

    def preview(
        self, sources: Sources, year: int, load_time: datetime | None = None
    ) -> dict[str, DataFrame]:
        """Dry-run `load_year` and return the rows it would append to each pending table."""
        self.model.validate_sources(sources)
        load = Load.of(range(year, year + 1), load_time, {year: 0})
        finished_loads = self.finished_loads()
        staged = self._staged(sources, load)
        pending_tables = list(
            self._pending(load, finished_loads, self._scheduled_runs())
        )

        def compute_delta(name: str) -> DataFrame:
            return self._delta(
                self.model.tables[name], staged, load, finished_loads[name]
            )

        return dict(
            zip(
                pending_tables,
                map_concurrently(self.spark, compute_delta, pending_tables),
            )
        )

    def compact(self, file_bytes: int = FILE_BYTES) -> list[str]:
        """Compact each table's small files to about `file_bytes` each, without changing any rows.

        Each table is swapped atomically, so an interruption loses no data, and load history is
        preserved. Superseded directories are deleted if this run wrote them. The others are no
        longer read, and are returned so that their owner can expire them.
        """

        def compact_table(table: AppendTable) -> list[str]:
            table.compact(file_bytes)
            table.publish()
            return table.release_superseded()

        with small_tasks(self.spark, self.most_rows(self.tables)):
            return list(
                chain(
                    *map_concurrently(self.spark, compact_table, self.tables.values())
                )
            )

    def finished_loads(self) -> dict[str, list[Load]]:
        """Return each table's committed yearly and timestamped loads, as recorded in storage."""
        return {
            name: Load.from_labels(t.history(), t.note)
            for name, t in self.tables.items()
        }

    def count_rows(self, sources: Sources, years: Years) -> dict[str, Counter[int]]:
        """Count the rows in each stage's source for each of `years`."""
        filtered_sources = self._narrow(sources, years)
        year_dfs = {
            name: df.select(row_year(df, self.model.stage(name)).alias("year"))
            for name, df in filtered_sources.items()
        }
        counts = {name: Counter() for name in year_dfs}
        for row in (
            union_with_label("stage", year_dfs)
            .groupBy("stage", "year")
            .count()
            .collect()
        ):
            counts[row.stage][row.year] = row["count"]
        return counts

    def _load_tasks(
        self, tables: Iterable[str], new_row_count: int
    ) -> AbstractContextManager[None]:
        """Size `small_tasks` for a load, which aggregates existing keys even for a tiny input."""
        return small_tasks(self.spark, max(new_row_count, self.most_rows(tables)))

    def _scheduled_runs(self) -> list[list[int]]:
        """Return the first and last year of every range that was run without a load time."""
        return read_json_sidecar(self.spark, self._runs_path) or []

    def _pending(
        self,
        load: Load,
        finished_loads: Mapping[str, Sequence[Load]],
        runs: Sequence[Sequence[int]],
    ) -> dict[str, Load]:
        attempted_years = {
            year for first, last in runs for year in range(first, last + 1)
        }
        remainders = {
            name: load.remainder(loads, attempted_years)
            for name, loads in finished_loads.items()
        }
        if not any(remainders.values()):
            log.info(
                "no year from %d to %d has rows left to load",
                load.years[0],
                load.years[-1],
            )
        return {name: remainder for name, remainder in remainders.items() if remainder}

    def _staged(self, sources: Sources, load: Load) -> Sources:
        filtered_sources = self._narrow(sources, load.years)
        return {
            s.name: stage(filtered_sources[s.name], s, load.time)
            for s in self.model.stages
        }

    def _narrow(self, sources: Sources, years: Years) -> Sources:
        return {
            s.name: filter_by_years(sources[s.name], s, years)
            for s in self.model.stages
        }

    def _delta(
        self,
        table: VaultTable,
        staged: Sources,
        load: Load,
        finished_loads: Sequence[Load],
    ) -> DataFrame:
        target = self.tables[table.table]
        if not load.taken:
            return empty_frame(self.spark, target.schema)
        if load.time or not isinstance(table, Satellite):
            return table_delta(self.model, table, staged, target.read_index())
        sweeps = [
            [scheduled_load_date(year) for year in years]
            for _, gap_years in groupby(
                load.taken, lambda year: count_loads_after(year, finished_loads)
            )
            for years in plan_replay_sweeps(
                {year: load.rows[year] for year in gap_years}
            )
        ]
        if count_loads_after(load.taken[0], finished_loads):
            existing_df = target.read().where(col("load_date") < sweeps[-1][-1])
        else:
            existing_df = target.read_index()
        return table_delta(self.model, table, staged, existing_df, sweeps)

    def _append_by_layer(
        self,
        commit_info: Mapping[str, tuple[str, object]],
        compute_delta: Callable[[VaultTable], DataFrame],
    ) -> None:
        """Compute all deltas concurrently, but write hubs, then links, then satellites.

        `commit_info` maps each table to be written to the label and metadata of its append.
        """

        def append_delta(table: VaultTable, upstream_futures: Sequence[Future]) -> None:
            delta_df = compute_delta(table)
            for upstream in upstream_futures:
                upstream.result()
            if self.should_stop and self.should_stop(table.table):
                raise LoadStoppedError(f"stopped before {table.table}")
            self.tables[table.table].append(delta_df, *commit_info[table.table])

        futures: list[Future] = []
        with ThreadPoolExecutor(max(len(commit_info), 1)) as pool:
            for layer in self.model.layers:
                upstream_futures = tuple(futures)
                for table in layer:
                    if table.table in commit_info:
                        thread_target = inheritable_thread_target(self.spark)(
                            append_delta
                        )
                        futures.append(
                            pool.submit(thread_target, table, upstream_futures)
                        )
        for future in futures:
            future.result()
