"""Raw input feeds, their schemas and their parsing rules.

A value is *malformed* if it is not null and does not match its format. A row is *valid* if it has
a row date and no malformed values. No other validation happens here: unexpected codes, other
nulls and duplicate deliveries all pass through.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StringType

from vaultloom.functions.names import quoted
from vaultloom.functions.parsing import (
    ALREADY_TYPED,
    AMOUNT,
    ISO_DATE,
    EPOCH_MILLIS,
    NUMERIC_ID,
    ISO_TIMESTAMP,
    ValueFormat,
)
from vaultloom.functions.years import Years, timestamp_literal
from vaultloom.operators.frames import conform_to_schema, to_struct_type
from vaultloom.session import configure_session

Inputs = Mapping[str, DataFrame]

LANDED_AT = "landed_at"


@dataclass(frozen=True)
class Source:
    """An input table with a declared schema."""

    table: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return to_struct_type(self.schema).names

    def path(self, input_dir: str) -> str:
        """Return the path of the table's Parquet file or dataset under `input_dir`."""
        return f"{input_dir}/{self.table}.parquet"

    def read(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read the table from `input_dir`."""
        return self.read_from(spark, self.path(input_dir))

    def read_from(self, spark: SparkSession, location: str) -> DataFrame:
        """Read a Parquet path or, if `location` has no slash, a catalog table like `mdm.user`."""
        if "/" in location:
            return configure_session(spark).read.schema(self.schema).parquet(location)
        spark.catalog.refreshTable(location)
        return conform_to_schema(configure_session(spark).table(location), self.schema)

    def read_stream(
        self, spark: SparkSession, input_dir: str, **options: str
    ) -> DataFrame:
        """Read the table's dataset under `input_dir` as a file stream."""
        reader = (
            configure_session(spark).readStream.schema(self.schema).options(**options)
        )
        return reader.parquet(self.path(input_dir))


@dataclass(frozen=True, kw_only=True)
class Feed(Source):
    """A source whose rows are assigned to a year by their `row_date` column.

    Attributes:
        formats: the format of each raw column that needs parsing.
        renamed: the new name of each column that is renamed after parsing.
        delivered_at: the column that orders rows by arrival time.
    """

    name: str
    row_date: str
    formats: Mapping[str, ValueFormat] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)
    delivered_at: str = LANDED_AT

    @property
    def typed_row_date(self) -> str:
        return self.renamed.get(self.row_date, self.row_date)

    @property
    def parses_text(self) -> bool:
        """Whether any string column is parsed, which needs regexes rather than just comparisons."""
        schema = to_struct_type(self.schema)
        return any(
            isinstance(schema[name].dataType, StringType) for name in self.formats
        )

    def value(self, column: str) -> Column:
        """Return the parsed value of a raw column, or null if it is malformed."""
        return F.expr(self._format(column).read(column))

    def year(self) -> Column:
        """Return the year of a raw row, or null if its row date is missing or malformed."""
        return F.year(self.value(self.row_date))

    def apparent_year(self) -> Column:
        """Return the year without the cost of validation, so malformed dates may also yield one."""
        return F.expr(self._format(self.row_date).year_of(self.row_date))

    def may_be_in_years(self, years: Years) -> Column:
        """Return a prefilter that keeps all rows in `years` and is pushed down even in an OR."""
        date_format = self._format(self.row_date)
        return (date_format.may_be_in_years or date_format.in_years)(
            self.row_date, years
        )

    def is_readable(self) -> Column:
        """Return a predicate for raw rows with no malformed values."""
        checks = (
            f"({quoted(c)} IS NULL OR {fmt.accepts(c)})"
            for c, fmt in self.formats.items()
        )
        return F.expr(" AND ".join(checks) or "true")

    def is_sound(self) -> Column:
        """Return a predicate for valid raw rows: those with a row date and no malformed values."""
        return isnotnull(self.row_date) & self.is_readable()

    def sound(
        self, raw_df: DataFrame, years: Years | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Parse the valid rows in `years` (default: all), adding `year` and the `keep` columns."""
        return self._typed(raw_df, self.is_sound(), self.formats, years, keep)

    def dated(self, raw_df: DataFrame, years: Years) -> DataFrame:
        """Parse the rows dated in `years`, adding `year` and setting malformed values to null."""
        has_valid_date = F.expr(self._format(self.row_date).accepts(self.row_date))
        return self._typed(raw_df, has_valid_date, [self.row_date], years)

    def _format(self, column: str) -> ValueFormat:
        return self.formats.get(column, ALREADY_TYPED)

    def _typed(
        self,
        raw_df: DataFrame,
        condition: Column,
        validated_columns: Collection[str],
        years: Years | None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        def build_parse_expr(column: str) -> str:
            fmt = self._format(column)
            expr = (
                fmt.convert(column) if column in validated_columns else fmt.read(column)
            )
            return f"{expr} AS {quoted(self.renamed.get(column, column))}"

        date_format = self._format(self.row_date)
        if years is not None:
            condition = date_format.in_years(self.row_date, years) & condition
        column_exprs = (
            build_parse_expr(column) for column in self.columns if column != LANDED_AT
        )
        year_expr = f"{date_format.year_of(self.row_date)} AS year"
        return raw_df.where(condition).selectExpr(
            *column_exprs, year_expr, *map(quoted, keep)
        )


PAYMENT = Feed(
    name="payment",
    table="stg_payment",
    schema="""user_id bigint, pay_doc_type string, pay_doc_num bigint, account string,
        phone string, billing_period string, pay_date string, sum string, landed_at timestamp""",
    row_date="pay_date",
    formats={"pay_date": ISO_DATE, "sum": AMOUNT},
)

BILLING = Feed(
    name="billing",
    table="stg_billing",
    schema="""user_id bigint, billing_period string, service string, tariff string, sum string,
        created_at string, landed_at timestamp""",
    row_date="created_at",
    formats={"sum": AMOUNT, "created_at": ISO_DATE},
)

ISSUE = Feed(
    name="issue",
    table="stg_issue",
    schema="""user_id string, start_time string, end_time string, title string,
        description string, service string, landed_at timestamp""",
    row_date="start_time",
    formats={
        "user_id": NUMERIC_ID,
        "start_time": ISO_TIMESTAMP,
        "end_time": ISO_TIMESTAMP,
    },
)

TRAFFIC = Feed(
    name="traffic",
    table="stg_traffic",
    schema="""user_id bigint, timestamp bigint, device_id string, device_ip_addr string,
        bytes_sent bigint, bytes_received bigint, landed_at timestamp""",
    row_date="timestamp",
    formats={"timestamp": EPOCH_MILLIS},
    renamed={"timestamp": "event"},
)

MASTER = Feed(
    name="mdm",
    table="mdm_user",
    schema="""id bigint, legal_type string, district string, registered_at timestamp,
        billing_mode string, is_vip boolean""",
    row_date="registered_at",
    delivered_at="registered_at",
)

MASTER_EDITS = Source(
    table="mdm_user_edit",
    schema=f"edit_id bigint, {MASTER.schema}, edited_at timestamp, is_deleted boolean",
)

FEEDS = {feed.name: feed for feed in (PAYMENT, BILLING, ISSUE, TRAFFIC, MASTER)}

# Feeds that arrive as individual events, as opposed to master data.
EVENT_FEEDS = ("payment", "billing", "issue", "traffic")


def read_inputs(
    spark: SparkSession,
    input_dir: str,
    feed_names: Iterable[str] = FEEDS,
    master: str | None = None,
) -> Inputs:
    """Read the given feeds as raw DataFrames, keyed by feed name.

    Master data is usually owned by another system. Use `master` to give its path or catalog table.
    """
    location_overrides = {MASTER.name: master} if master else {}
    return {
        name: FEEDS[name].read_from(
            spark, location_overrides.get(name, FEEDS[name].path(input_dir))
        )
        for name in feed_names
    }


def read_named_inputs(spark: SparkSession, locations: Mapping[str, str]) -> Inputs:
    """Read the current raw rows of each feed from its catalog table or path."""
    return {
        name: FEEDS[name].read_from(spark, location)
        for name, location in locations.items()
    }


def select_valid_rows(inputs: Inputs, years: Years | None = None) -> Inputs:
    """Return the parsed valid rows of each input. See `Feed.sound`."""
    return {name: FEEDS[name].sound(raw_df, years) for name, raw_df in inputs.items()}


def filter_landed_before(inputs: Inputs, cutoff: datetime) -> Inputs:
    """Filter each input to the rows that landed before `cutoff`."""
    return {
        name: df.where(col(LANDED_AT) < timestamp_literal(cutoff))
        for name, df in inputs.items()
    }


def deduplicate_raw(raw_df: DataFrame) -> DataFrame:
    """Drop `landed_at` and deduplicate rows that were delivered more than once."""
    return raw_df.drop(LANDED_AT).distinct()
