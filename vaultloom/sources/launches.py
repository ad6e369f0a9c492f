"""Raw responses from a launch catalogue API: JSON arrays of nested launch documents."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    forall,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    schema_of_variant,
    sha2,
    size,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from vaultloom.operators.frames import evaluate_once, to_struct_type
from vaultloom.session import configure_session
from vaultloom.sources.feeds import Source
from vaultloom.storage.folders import list_empty_files

RESPONSES = Source(
    "launch_response", "response_id bigint, fetched_at timestamp, body string"
)

# The fields extracted from a launch document; any others are ignored.
DOCUMENT_TYPE = """struct<
    flight_number: bigint,
    mission_name: string,
    launch_year: string,
    launch_date_utc: string,
    rocket: struct<rocket_id: string, rocket_name: string, rocket_type: string>,
    launch_site: struct<site_name_long: string>,
    launch_success: boolean,
    launch_failure_details: struct<reason: string>>"""

FLAT_SCHEMA = """flight_number bigint, mission_name string, launch_year string,
    launch_date_utc string, rocket_id string, rocket_name string, rocket_type string,
    site_name_long string, launch_success boolean, failure_reason string"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder with one response per file into the `RESPONSES` schema.

    `response_id` is a hash of the file path and `fetched_at` is the file's modification time.
    """
    reader = configure_session(spark).read.option("recursiveFileLookup", "true")
    files_df = reader.text(folder, wholetext=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )
    if empty_files := list_empty_files(spark, folder):
        empty_files_df = spark.createDataFrame(
            empty_files, "path string, millis bigint"
        )
        files_df = files_df.union(
            empty_files_df.select("path", timestamp_millis("millis"), lit(""))
        )
    return files_df.select(xxhash64("path").alias("response_id"), "fetched_at", "body")


def may_contain_year(year: int) -> Column:
    """Return a prefilter that avoids parsing most response bodies from other years.

    The year appears literally unless its digits are Unicode-escaped, so those bodies also match.
    """
    body = col("body")
    return body.contains(f"{year:04d}") | body.contains(r"\u003")


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add `launches`, which is null unless the body is one complete array of launch objects.

    `from_json` accepts a single object as an array and ignores anything after the first value.
    Wrapping the body in an envelope makes both errors. The body is placed between two sentinels
    holding its own hash, which it cannot contain, so it cannot close the envelope or forge another.

    `from_json` also coerces any value to a string, so string fields are parsed as variants and
    then type-checked.
    """
    sentinel = concat(lit('[{"mission_name":"'), sha2("body", 256), lit('"}]'))
    variant_schema = DOCUMENT_TYPE.replace(": string", ": variant")
    envelope = from_json(
        concat(
            lit('{"bodies":['),
            sentinel,
            lit(","),
            "body",
            lit(","),
            sentinel,
            lit("]}"),
        ),
        f"bodies array<array<{variant_schema}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    parsed_df = evaluate_once(
        responses_df.withColumn("envelope", envelope), ["envelope"]
    )
    header, launches, trailer = (
        get("envelope.bodies", position) for position in range(3)
    )

    def is_sentinel(element: Column) -> Column:
        return get(element, 0)["mission_name"].cast("string") == sha2("body", 256)

    def is_valid_launch(document: Column) -> Column:
        types = array(
            *map(
                schema_of_variant,
                _iter_string_fields(document, to_struct_type(DOCUMENT_TYPE)),
            )
        )
        invalid_types = array_except(array_compact(types), lit(["STRING", "VOID"]))
        return document.isNotNull() & (size(invalid_types) == 0)

    is_valid = (
        isnull("envelope.corrupt")
        & (size("envelope.bodies") == 3)
        & is_sentinel(header)
        & is_sentinel(trailer)
        & forall(launches, is_valid_launch)
    )
    typed_launches = when(is_valid, launches.cast(f"array<{DOCUMENT_TYPE}>"))
    return parsed_df.withColumn("launches", typed_launches).drop("envelope")


def _iter_string_fields(document: Column, schema: StructType) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_string_fields(document[field.name], field.dataType)
        elif isinstance(field.dataType, StringType):
            yield document[field.name]


def optional_field(parent: Column, name: str, default: str) -> Column:
    """Return a field of the struct `parent`, or `default` if the struct itself is null."""
    return when(parent.isNull(), default).otherwise(parent[name])


def flatten_launches(responses_df: DataFrame) -> DataFrame:
    """Flatten valid responses to one row per launch, numbered from 1 within each response."""
    return flatten_parsed(parse_responses(responses_df))


def flatten_parsed(parsed_df: DataFrame) -> DataFrame:
    """Flatten the output of `parse_responses` to one row per launch."""
    exploded_df = parsed_df.select(
        "response_id", "fetched_at", posexplode("launches").alias("position", "launch")
    )
    reason = optional_field(col("launch.launch_failure_details"), "reason", "")
    return exploded_df.select(
        "response_id",
        "fetched_at",
        (col("position") + 1).alias("element_no"),
        "launch.flight_number",
        "launch.mission_name",
        "launch.launch_year",
        "launch.launch_date_utc",
        "launch.rocket.*",
        "launch.launch_site.*",
        "launch.launch_success",
        reason.alias("failure_reason"),
    )
