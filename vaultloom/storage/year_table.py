"""Tables that are partitioned and overwritten by calendar year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from vaultloom.functions.years import Years, year_in
from vaultloom.operators.frames import (
    Schema,
    conform_to_schema,
    empty_frame,
    to_struct_type,
)
from vaultloom.storage import catalog
from vaultloom.storage.folders import (
    partition_path,
    replace_partitions,
    list_partitions,
)
from vaultloom.storage.rewriting import PartitionRewriter


class YearPartitionedTable:
    """A Parquet table partitioned by `year`, which must be a column of `schema`.

    Overwriting years is idempotent, so an interrupted write can be recovered by rerunning it.
    Writes are not atomic for readers, and concurrent writers are not supported. If `name` is
    given, the table is registered in the catalog.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, name: str | None = None
    ) -> None:
        if name:
            catalog.check_table_ownership(spark, name, path)
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.name = name
        self.rewriter = PartitionRewriter(
            spark, path, self.schema, "year", self.replace, lambda _: self.publish()
        )

    def years(self) -> list[int]:
        """Return the years that have a partition directory, including truncated partitions."""
        return sorted(
            int(year) for (year,) in list_partitions(self.spark, self.path, ["year"])
        )

    def read(self, years: Years | None = None) -> DataFrame:
        """Read the given `years` (default: all). An unwritten table yields an empty DataFrame."""
        if not self.years():
            return empty_frame(self.spark, self.schema)
        df = conform_to_schema(
            self.spark.read.schema(self.schema).parquet(self.path), self.schema
        )
        return df if years is None else df.where(year_in("year", years))

    def replace(self, rows: DataFrame, years: Years) -> None:
        """Overwrite `years` with `rows` in one write, truncating any of them with no new rows."""
        rows = conform_to_schema(rows, self.schema).where(year_in("year", years))
        replace_partitions(
            rows, self.path, ["year"], lambda partition: int(partition[0]) in years
        )
        self.publish()

    def delete(self, year: int) -> None:
        """Truncate a year's partition. Does nothing if the partition does not exist."""
        if year in self.years():
            empty_df = empty_frame(self.spark, self.schema).drop("year")
            empty_df.write.parquet(
                partition_path(self.path, ["year"], [year]), mode="overwrite"
            )
            self.publish()

    def delete_rows(self, key: Column, delete_keys_df: DataFrame) -> None:
        """Delete rows whose `key` matches a `doomed_key` by rewriting the affected years."""
        self.rewriter.delete(self.read, key, delete_keys_df)

    def publish(self) -> None:
        """Create or update the catalog entry, if the table has a name."""
        if self.name:
            catalog.publish(
                self.spark, self.name, self.path, self.schema, "year", self.years()
            )
