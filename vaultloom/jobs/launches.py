"""Launch jobs: the CSV export partitioned by year and rocket, and the table of current flights."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from vaultloom.functions.csv_text import (
    READ_OPTIONS,
    RECORD_SEPARATOR,
    csv_record,
    split_records,
)
from vaultloom.functions.years import Years, year_in
from vaultloom.operators.frames import empty_frame, evaluate_once, to_struct_type
from vaultloom.plans.layouts import LAUNCH_YEARS
from vaultloom.session import materialize, configure_session
from vaultloom.sources.launches import (
    FLAT_SCHEMA,
    RESPONSES,
    flatten_launches,
    flatten_parsed,
    may_contain_year,
    parse_responses,
)
from vaultloom.storage.folders import replace_partitions, list_partitions
from vaultloom.storage.keyed_table import KeyedTable

# Each exported year has one partition with all its launches and one partition per rocket.
ALL_ROCKETS = "all"
ROCKET_PARTITIONS = (ALL_ROCKETS, "falcon1", "falcon9", "falconheavy")

# Multiline CSV files are not splittable across tasks, so keep them small.
RECORDS_PER_FILE = 100_000

_PARTITION_COLUMNS = ["year", "rocket"]
_PARTITION_SCHEMA = "year int, rocket string"


def filter_launches(
    launches_df: DataFrame, years: Years, rocket: str | None = None
) -> DataFrame:
    """Add an integer `year` to flattened launches and filter by `years` and optionally `rocket`."""
    raw_year = col("launch_year")
    df = launches_df.withColumn(
        "year", when(raw_year.rlike(r"\A\d{4}\z"), raw_year.cast("int"))
    )
    df = df.where(year_in("year", years))
    return df if rocket is None else df.where(col("rocket_id") == rocket)


class ResponseQuarantine:
    """A deduplicated table of responses with a malformed body, stored under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        path = f"{root}/quarantine/{RESPONSES.table}"
        self.table = KeyedTable(
            spark, path, RESPONSES.schema, ["response_id"], ["fetched_at"]
        )

    def screen(self, responses_df: DataFrame) -> DataFrame:
        """Quarantine malformed responses and return the flattened launches from the valid ones.

        Each body is parsed once, and only malformed bodies are retained after parsing.
        """
        is_malformed = isnull("launches")
        parsed_df = evaluate_once(parse_responses(responses_df), ["launches"])
        parsed_df = materialize(
            parsed_df.withColumn("body", when(is_malformed, col("body")))
        )
        self.table.merge(parsed_df.where(is_malformed))
        return flatten_parsed(parsed_df)

    def read(self) -> DataFrame:
        """Read the quarantined responses."""
        return self.table.read()


class LaunchExport:
    """Exports launches as headerless CSV files to `root/launches/year=Y/rocket=R`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure_session(spark)
        self.path = f"{root}/launches"
        self.quarantine = ResponseQuarantine(spark, root)

    def export(
        self,
        responses_df: DataFrame,
        years: Years = LAUNCH_YEARS,
        rockets: Sequence[str] = ROCKET_PARTITIONS,
    ) -> None:
        """Overwrite the partitions for `years` and `rockets`, and quarantine malformed responses.

        A partition with no matching launches is cleared.
        """
        self._replace(self.quarantine.screen(responses_df), years, rockets)

    def export_partition(
        self, responses_df: DataFrame, year: int, rocket: str | None = None
    ) -> None:
        """Overwrite only the partition for `year` and `rocket`, which defaults to `all`."""
        candidates_df = responses_df.where(may_contain_year(year))
        launches_df = filter_launches(flatten_launches(candidates_df), [year], rocket)
        self._replace(launches_df, [year], [rocket or ALL_ROCKETS])

    def read(self, year: int | None = None, rocket: str | None = None) -> DataFrame:
        """Read typed launches, optionally filtered by partition. Empty fields are read as null."""
        return self._read("csv", FLAT_SCHEMA, READ_OPTIONS, year, rocket)

    def read_records(
        self, year: int | None = None, rocket: str | None = None
    ) -> DataFrame:
        """Like `read`, but return each record's raw text in a `csv_record` column."""
        files_df = self._read(
            "text", "value string", {"wholetext": "true"}, year, rocket
        )
        record = explode(split_records(col("value")))
        return files_df.select(*_PARTITION_COLUMNS, record.alias("csv_record"))

    def _replace(
        self, launches_df: DataFrame, years: Years, rockets: Sequence[str]
    ) -> None:
        for rocket in rockets:
            if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", rocket):
                raise ValueError(f"not usable as a folder name: {rocket!r}")
        candidate_partitions = array(lit(ALL_ROCKETS), "rocket_id")
        rocket_partition = explode(
            array_intersect(candidate_partitions, lit(list(rockets)))
        )
        records_df = (
            filter_launches(launches_df, years)
            .withColumn("value", csv_record(to_struct_type(FLAT_SCHEMA)))
            .select("value", "year", rocket_partition.alias("rocket"))
        )
        replace_partitions(
            records_df,
            self.path,
            _PARTITION_COLUMNS,
            in_scope=lambda partition: int(partition[0]) in years
            and partition[1] in rockets,
            file_format="text",
            lineSep=RECORD_SEPARATOR,
            maxRecordsPerFile=str(RECORDS_PER_FILE),
        )

    def _read(
        self,
        file_format: str,
        schema: str,
        options: dict,
        year: int | None,
        rocket: str | None,
    ) -> DataFrame:
        read_schema = to_struct_type(f"{_PARTITION_SCHEMA}, {schema}")
        if not list_partitions(self.spark, self.path, _PARTITION_COLUMNS):
            return empty_frame(self.spark, read_schema)
        df = self.spark.read.load(self.path, file_format, read_schema, **options)
        for column, value in zip(_PARTITION_COLUMNS, (year, rocket)):
            if value is not None:
                df = df.where(col(column) == value)
        return df.select(*read_schema.names)


class FlightTable:
    """A table under `root` with one row per flight, from the latest response that contains it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = KeyedTable(
            configure_session(spark),
            f"{root}/flights",
            f"{FLAT_SCHEMA}, response_id bigint, fetched_at timestamp, element_no int",
            keys=["flight_number"],
            version=["fetched_at", "response_id", "element_no"],
        )

    def merge(self, responses_df: DataFrame) -> None:
        """Upsert flights from a batch of responses. An older response never overwrites a newer row."""
        self.table.merge(
            flatten_launches(responses_df).where(isnotnull("flight_number"))
        )

    def read(self) -> DataFrame:
        """Read the latest record for each flight."""
        return self.table.read().drop("element_no")
