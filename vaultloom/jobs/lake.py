"""The data lake: four typed tables and a traffic mart, each overwritten by year partition.

Parsing is permissive. A row is dropped only if its row date cannot be parsed; any other invalid
value becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from vaultloom.functions.parsing import truncate_amount
from vaultloom.functions.years import Years
from vaultloom.plans.layouts import LAKE_COLUMNS, LAKE_YEARS, USER_TRAFFIC_COLUMNS
from vaultloom.session import map_concurrently, configure_session
from vaultloom.sources.feeds import FEEDS, Inputs
from vaultloom.storage.catalog import ensure_schema_location
from vaultloom.storage.year_table import YearPartitionedTable

USER_TRAFFIC_MART = "dm_user_traffic"


def build_lake_rows(feed: str, raw_df: DataFrame, years: Years) -> DataFrame:
    """Filter a raw feed to `years` and cast its columns to the lake's types."""
    typed_df = FEEDS[feed].dated(raw_df, years)
    return (
        typed_df.withColumn("sum", truncate_amount("sum"))
        if "sum" in typed_df.columns
        else typed_df
    )


def bytes_received_aggregates() -> list[Column]:
    """Return the aggregate expressions for the traffic mart."""
    return [
        F.max("bytes_received").alias("max_received"),
        F.min("bytes_received").alias("min_received"),
        avg("bytes_received").alias("avg_received"),
    ]


class Lake:
    """The five lake tables, stored under `root` and registered in the catalog `schema` if given."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str | None = None
    ) -> None:
        self.spark = configure_session(spark)
        table_schemas = {
            f"ods_{feed}": columns for feed, columns in LAKE_COLUMNS.items()
        }
        table_schemas[USER_TRAFFIC_MART] = USER_TRAFFIC_COLUMNS
        self.tables = {
            name: YearPartitionedTable(
                spark,
                f"{root}/{name}",
                f"{columns}, year int",
                schema and f"{schema}.{name}",
            )
            for name, columns in table_schemas.items()
        }

    @classmethod
    def in_schema(cls, spark: SparkSession, schema: str) -> Lake:
        """Open a lake whose tables are registered in a catalog schema and stored at its location."""
        return cls(spark, ensure_schema_location(spark, schema), schema)

    def read(self, table: str, years: Years | None = None) -> DataFrame:
        """Read a lake table, optionally filtered to `years`."""
        return self.tables[table].read(years)

    def load_year(self, inputs: Inputs, year: int) -> None:
        """Load a single year."""
        self.load(inputs, [year])

    def load(self, inputs: Inputs, years: Years = LAKE_YEARS) -> None:
        """Overwrite `years` in each input feed's table, rebuilding the mart after traffic loads.

        Each feed is scanned once, regardless of the number of years. An interrupted load is safe
        to rerun.
        """

        def load_with_dependents(feed: str) -> None:
            self.load_feed(feed, inputs[feed], years)
            if feed == "traffic":
                self.build_mart(years)

        map_concurrently(self.spark, load_with_dependents, inputs)

    def load_feed(
        self, feed: str, raw_df: DataFrame, years: Years = LAKE_YEARS
    ) -> None:
        """Overwrite the partitions for `years` in one feed's table."""
        self.tables[f"ods_{feed}"].replace(build_lake_rows(feed, raw_df, years), years)

    def build_mart(self, years: Years = LAKE_YEARS) -> None:
        """Rebuild the mart's partitions for `years` from the traffic table."""
        traffic_df = self.read("ods_traffic", years)
        user_traffic_df = traffic_df.groupBy("year", "user_id").agg(
            *bytes_received_aggregates()
        )
        self.tables[USER_TRAFFIC_MART].replace(user_traffic_df, years)
