"""Queries that run the rocket launch jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vaultloom.functions.years import timestamp_literal
from vaultloom.jobs.launches import (
    ALL_ROCKETS,
    FlightTable,
    LaunchExport,
    ResponseQuarantine,
    filter_launches,
)
from vaultloom.operators.frames import union_by_name
from vaultloom.queries.workspace import RUN_YEAR
from vaultloom.session import new_scratch_path
from vaultloom.sources.launches import RESPONSES, flatten_launches

_TEXT_FIELDS = "mission_name|launch_year|launch_date_utc|rocket_id|rocket_name|rocket_type|site_name_long"

# One flattened row per launch in each parseable response.
FLAT_LAUNCHES = """
    SELECT response_id, fetched_at, CAST(element_no AS INT) AS element_no,
        CAST(launch ->> '$.flight_number' AS BIGINT) AS flight_number,
        launch ->> '$.mission_name' AS mission_name,
        launch ->> '$.launch_year' AS launch_year,
        launch ->> '$.launch_date_utc' AS launch_date_utc,
        launch ->> '$.rocket.rocket_id' AS rocket_id,
        launch ->> '$.rocket.rocket_name' AS rocket_name,
        launch ->> '$.rocket.rocket_type' AS rocket_type,
        launch ->> '$.launch_site.site_name_long' AS site_name_long,
        CAST(launch ->> '$.launch_success' AS BOOLEAN) AS launch_success,
        CASE WHEN json_type(launch, '$.launch_failure_details') = 'OBJECT'
            THEN launch ->> '$.launch_failure_details.reason' ELSE '' END AS failure_reason
    FROM (
        SELECT response_id, fetched_at, unnest(elements) AS launch,
            generate_subscripts(elements, 1) AS element_no
        FROM (
            SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS elements
            FROM launch_response)
        WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN elements]))
"""


def launch_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten parseable responses to one row per launch and quarantine malformed responses."""
    quarantine = ResponseQuarantine(spark, new_scratch_path(spark, "launches"))
    return quarantine.screen(RESPONSES.read(spark, data_dir)).drop("fetched_at")


LAUNCH_JSON_FLATTEN_SQL = f"SELECT * EXCLUDE (fetched_at) FROM ({FLAT_LAUNCHES})"


def job_launch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all years as CSV partitioned by year and rocket, then read the output back."""
    export = LaunchExport(spark, new_scratch_path(spark, "launches"))
    export.export(RESPONSES.read(spark, data_dir))
    return export.read()


JOB_LAUNCH_EXPORT_SQL = f"""
    SELECT TRY_CAST(launch_year AS INT) AS year, rocket, flight_number,
        nullif(COLUMNS('{_TEXT_FIELDS}'), '') AS "\\0", launch_success,
        nullif(failure_reason, '') AS failure_reason
    FROM ({FLAT_LAUNCHES})
    JOIN unnest(['all', 'falcon1', 'falcon9', 'falconheavy']) AS folders (rocket)
        ON rocket IN ('all', rocket_id)
    WHERE regexp_full_match(launch_year, '[0-9]{{4}}') AND launch_year >= '2005'
"""


def launches_of_rocket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened launches for one year and rocket directly from the raw responses."""
    launches = flatten_launches(RESPONSES.read(spark, data_dir))
    return filter_launches(launches, [RUN_YEAR], "falcon9").drop("year")


LAUNCHES_OF_ROCKET_SQL = (
    f"FROM ({FLAT_LAUNCHES}) WHERE launch_year = '2020' AND rocket_id = 'falcon9'"
)


def launch_year_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yearly export for 2020 and read back its four CSV partitions."""
    export = LaunchExport(spark, new_scratch_path(spark, "launches"))
    export.export(RESPONSES.read(spark, data_dir), [RUN_YEAR])
    return export.read()


LAUNCH_YEAR_EXPORT_SQL = f"FROM ({JOB_LAUNCH_EXPORT_SQL}) WHERE year = 2020"


def launch_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one year/rocket partition of the full export without scanning other partitions."""
    export = LaunchExport(spark, new_scratch_path(spark, "launches"))
    export.export(RESPONSES.read(spark, data_dir))
    return export.read(RUN_YEAR, "falcon9")


LAUNCH_FOLDER_SQL = f"FROM ({LAUNCH_YEAR_EXPORT_SQL}) WHERE rocket = 'falcon9'"


def launch_csv_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw CSV records exported for 2020, for one rocket and for all rockets."""
    export = LaunchExport(spark, new_scratch_path(spark, "launches"))
    responses = RESPONSES.read(spark, data_dir)
    export.export_partition(responses, RUN_YEAR, "falcon9")
    export.export_partition(responses, RUN_YEAR)
    partitions = (
        export.read_records(RUN_YEAR, rocket) for rocket in ("falcon9", ALL_ROCKETS)
    )
    return union_by_name(partitions).drop("year")


LAUNCH_CSV_PARTITION_SQL = f"""
    SELECT rocket, array_to_string([
        CASE WHEN regexp_matches(field, '[,"\\r\\n]') THEN '"' || replace(field, '"', '""') || '"'
            ELSE coalesce(field, '') END
        FOR field IN [
            CAST(flight_number AS VARCHAR), {_TEXT_FIELDS.replace("|", ", ")},
            CASE launch_success WHEN true THEN 'True' WHEN false THEN 'False' END, failure_reason]
    ], ',') AS csv_record
    FROM ({JOB_LAUNCH_EXPORT_SQL}) WHERE year = 2020 AND rocket IN ('all', 'falcon9')
"""


def launch_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert responses out of order (pre-2018 last) and return the latest record per flight."""
    flights = FlightTable(spark, new_scratch_path(spark, "launches"))
    responses = RESPONSES.read(spark, data_dir)
    is_recent = col("fetched_at") >= timestamp_literal(datetime(2018, 1, 1))
    for batch_filter in (is_recent, ~is_recent):
        flights.merge(responses.where(batch_filter))
    return flights.read()


LAUNCH_UPSERT_LATEST_SQL = f"""
    SELECT * EXCLUDE (response_id, fetched_at, element_no), response_id, fetched_at
    FROM ({FLAT_LAUNCHES}) WHERE flight_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY flight_number ORDER BY fetched_at DESC, response_id DESC, element_no DESC) = 1
"""
