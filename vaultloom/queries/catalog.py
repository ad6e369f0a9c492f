"""Finding the queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vaultloom.queries import (
    checks,
    dimensions,
    estimates,
    lake,
    launches,
    marts,
    ods,
    orders,
    quality,
    stages,
    streams,
    upkeep,
    vault_jobs,
    vault_tables,
    yearly_steps,
)

_MODULES = (
    lake,
    ods,
    stages,
    vault_tables,
    vault_jobs,
    upkeep,
    yearly_steps,
    orders,
    launches,
    checks,
    quality,
    dimensions,
    marts,
    streams,
    estimates,
)


@dataclass(frozen=True)
class Query:
    """A ready-made run, with the DuckDB statement of its result if there is one."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
