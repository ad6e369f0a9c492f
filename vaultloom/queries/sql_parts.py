"""Shared DuckDB fragments for the reference SQL that defines each query's expected result.

They reimplement the rules in plain SQL and reuse nothing from the Spark code or the declared
models, so comparing the two is an independent check. `with_shared_ctes` provides these CTEs:

- `parsed_<feed>`: raw rows with typed `t_<column>` values and an `unreadable` flag
- `payment`, `billing`, `issue`, `traffic`: typed, valid rows of any year; where present,
  `copy_no` numbers duplicate deliveries, so filtering on `copy_no = 1` deduplicates them
- `lake_<feed>`, `ods_<feed>`, `staged_<feed>`: rows of the lake, ODS and staging layers
"""

from __future__ import annotations

from collections.abc import Iterable


def norm(value: str) -> str:
    """Return SQL that normalizes `value` to trimmed upper-case text, or null if empty."""
    return f"nullif(upper(trim(CAST({value} AS VARCHAR), ' ')), '')"


def hash_key_sql(*values: str) -> str:
    """Return SQL for the MD5 hash key of the normalized values."""
    if len(values) == 1:
        return f"md5({norm(values[0])})"
    parts = [f"coalesce({norm(value)}, '^^')" for value in values]
    any_present = " OR ".join(f"{part} <> '^^'" for part in parts)
    return f"CASE WHEN {any_present} THEN md5(concat_ws('||', {', '.join(parts)})) END"


def set_differences_sql(value: str, codes: tuple[str, ...]) -> str:
    """Return a SQL aggregate counting distinct values not in `codes` plus missing codes."""
    unexpected_count = f"count(DISTINCT {value}) FILTER ({value} NOT IN {codes})"
    return f"{unexpected_count} + {len(codes)} - count(DISTINCT {value}) FILTER ({value} IN {codes})"


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def _typed(column: str, pattern: str, sql_type: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), TRY_CAST({trimmed} AS {sql_type}), NULL)"


def _timestamp_sql(column: str) -> str:
    time_pattern = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
    timestamp = _typed(
        column, f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{time_pattern})?", "TIMESTAMP"
    )
    return f"CASE WHEN year({timestamp}) >= 1 THEN {timestamp} END"


_AMOUNT_SQL = _typed('"sum"', r"[+-]?[0-9]{1,15}(\.[0-9]{1,2})?", "DECIMAL(18,2)")
_LOAD_DATE_SQL = "make_timestamp(year + 1, 1, 1, 0, 0, 0) AS load_date"
_PAYMENT_KEY_COLUMNS = (
    "user_id, pay_doc_type, pay_doc_num, account, phone, billing_period"
)
_BILLING_KEY_COLUMNS = "user_id, billing_period, service, tariff"
_TRAFFIC_COLUMNS = (
    "user_id, event, device_id, device_ip_addr, bytes_sent, bytes_received"
)

_SHARED_CTES = f"""
parsed_payment AS (
    SELECT *, CAST({_timestamp_sql("pay_date")} AS DATE) AS t_date, {_AMOUNT_SQL} AS t_sum,
        (pay_date IS NOT NULL AND t_date IS NULL) OR ("sum" IS NOT NULL AND t_sum IS NULL)
            AS unreadable,
        CAST(year(t_date) AS INT) AS year
    FROM stg_payment),
parsed_billing AS (
    SELECT *, CAST({_timestamp_sql("created_at")} AS DATE) AS t_date, {_AMOUNT_SQL} AS t_sum,
        (created_at IS NOT NULL AND t_date IS NULL) OR ("sum" IS NOT NULL AND t_sum IS NULL)
            AS unreadable,
        CAST(year(t_date) AS INT) AS year
    FROM stg_billing),
parsed_issue AS (
    SELECT *, {_typed("user_id", "[0-9]{1,18}", "BIGINT")} AS t_user,
        {_timestamp_sql("start_time")} AS t_start, {_timestamp_sql("end_time")} AS t_end,
        (user_id IS NOT NULL AND t_user IS NULL) OR (start_time IS NOT NULL AND t_start IS NULL)
            OR (end_time IS NOT NULL AND t_end IS NULL) AS unreadable,
        CAST(year(t_start) AS INT) AS year
    FROM stg_issue),
parsed_traffic AS (
    SELECT *,
        epoch_ms(CASE WHEN "timestamp" BETWEEN 0 AND 253402300799999 THEN "timestamp" END) AS event,
        "timestamp" IS NOT NULL AND event IS NULL AS unreadable,
        CAST(year(event) AS INT) AS year
    FROM stg_traffic),
payment AS (
    SELECT {_PAYMENT_KEY_COLUMNS}, t_date AS pay_date, t_sum AS "sum", year, landed_at,
        row_number() OVER (PARTITION BY {_PAYMENT_KEY_COLUMNS}, p.pay_date, p."sum") AS copy_no
    FROM parsed_payment p WHERE NOT unreadable AND year IS NOT NULL),
billing AS (
    SELECT {_BILLING_KEY_COLUMNS}, t_sum AS "sum", t_date AS created_at, year, landed_at,
        row_number() OVER (PARTITION BY {_BILLING_KEY_COLUMNS}, b.created_at, b."sum") AS copy_no
    FROM parsed_billing b WHERE NOT unreadable AND year IS NOT NULL),
issue AS (
    SELECT t_user AS user_id, t_start AS start_time, t_end AS end_time, service, description,
        title, year, landed_at,
        row_number() OVER (
            PARTITION BY i.user_id, i.start_time, i.end_time, service, description, title
        ) AS copy_no
    FROM parsed_issue i WHERE NOT unreadable AND year IS NOT NULL),
traffic AS (SELECT {_TRAFFIC_COLUMNS}, year, landed_at FROM parsed_traffic WHERE year IS NOT NULL),
lake_payment AS (
    SELECT {_PAYMENT_KEY_COLUMNS}, t_date AS pay_date, TRY_CAST(trunc(t_sum) AS INT) AS "sum", year,
        landed_at
    FROM parsed_payment WHERE year >= 2012),
lake_billing AS (
    SELECT {_BILLING_KEY_COLUMNS}, TRY_CAST(trunc(t_sum) AS INT) AS "sum", t_date AS created_at, year,
        landed_at
    FROM parsed_billing WHERE year >= 2012),
lake_issue AS (
    SELECT t_user AS user_id, t_start AS start_time, t_end AS end_time, title, description,
        service, year, landed_at
    FROM parsed_issue WHERE year >= 2012),
lake_traffic AS (SELECT * FROM traffic WHERE year >= 2012),
ods_payment AS (SELECT * EXCLUDE (copy_no) FROM payment WHERE year >= 2010),
ods_billing AS (SELECT * EXCLUDE (copy_no) FROM billing WHERE year >= 2010),
ods_issue AS (SELECT * EXCLUDE (copy_no) FROM issue WHERE year >= 2010),
ods_traffic AS (
    SELECT * REPLACE (date_trunc('second', event) AS event) FROM traffic WHERE year >= 2010),
ods_mdm AS (
    SELECT *, CAST(year(registered_at) AS INT) AS year FROM mdm_user WHERE year >= 2010),
staged_payment AS (
    SELECT *, CAST(user_id AS VARCHAR) AS user_key, account AS account_key,
        billing_period AS billing_period_key, pay_doc_type AS pay_doc_type_key,
        'payment - data lake' AS record_source,
        {hash_key_sql("user_id")} AS user_pk,
        {hash_key_sql("account")} AS account_pk,
        {hash_key_sql("billing_period")} AS billing_period_pk,
        {hash_key_sql("pay_doc_type")} AS pay_doc_type_pk,
        {hash_key_sql("user_id", "billing_period", "pay_doc_type")} AS pay_pk,
        {hash_key_sql("user_id", "account")} AS user_account_pk,
        {hash_key_sql("user_id", "phone")} AS user_hashdiff,
        {hash_key_sql("pay_doc_type", "pay_doc_num", '"sum"')} AS pay_hashdiff,
        {_LOAD_DATE_SQL}, pay_date AS effective_from
    FROM ods_payment),
staged_billing AS (
    SELECT *, CAST(user_id AS VARCHAR) AS user_key, billing_period AS billing_period_key,
        service AS service_key, tariff AS tariff_key, 'billing - data lake' AS record_source,
        {hash_key_sql("user_id")} AS user_pk,
        {hash_key_sql("billing_period")} AS billing_period_pk,
        {hash_key_sql("service")} AS service_pk,
        {hash_key_sql("tariff")} AS tariff_pk,
        {hash_key_sql("user_id", "billing_period", "service", "tariff")}
            AS user_billing_period_service_tariff_pk,
        {_LOAD_DATE_SQL}, created_at AS effective_from
    FROM ods_billing),
staged_issue AS (
    SELECT *, CAST(user_id AS VARCHAR) AS user_key, service AS service_key,
        'issue - data lake' AS record_source,
        {hash_key_sql("user_id")} AS user_pk,
        {hash_key_sql("service")} AS service_pk,
        {hash_key_sql("user_id", "service")} AS user_service_pk,
        {hash_key_sql("user_id", "service", "description", "title")} AS service_hashdiff,
        {_LOAD_DATE_SQL}
    FROM ods_issue),
staged_traffic AS (
    SELECT *, CAST(user_id AS VARCHAR) AS user_key, device_id AS device_id_key,
        'traffic - data lake' AS record_source,
        {hash_key_sql("user_id")} AS user_pk,
        {hash_key_sql("device_id")} AS device_id_pk,
        {hash_key_sql("user_id", "device_id")} AS user_device_pk,
        {hash_key_sql("user_id", "device_id", "device_ip_addr")} AS device_hashdiff,
        {_LOAD_DATE_SQL}, event AS effective_from
    FROM ods_traffic),
staged_mdm AS (
    SELECT *, CAST(id AS VARCHAR) AS user_key, 'mdm' AS record_source, {hash_key_sql("id")} AS user_pk,
        {hash_key_sql("id", "legal_type", "district", "registered_at", "billing_mode", "is_vip")}
            AS mdm_hashdiff,
        {_LOAD_DATE_SQL}
    FROM ods_mdm)"""


def with_shared_ctes(query: str, **extra_ctes: str) -> str:
    """Prefix `query` with a WITH clause defining the shared CTEs and any `extra_ctes`."""
    extra_sql = "".join(
        f",\n{name} AS ({definition})" for name, definition in extra_ctes.items()
    )
    return f"WITH {_SHARED_CTES}{extra_sql}\n{query}"


def hub_sql(entity: str, *stages: str) -> str:
    """Return SQL for a hub's contents after all yearly loads.

    Ties are broken by the order of `stages`, then by the lowest business key.
    """
    columns = f"{entity}_pk, {entity}_key, load_date, record_source"
    candidates = union_all(
        f"SELECT {columns}, {i} AS n FROM {stage}" for i, stage in enumerate(stages)
    )
    return f"""
        SELECT {columns} FROM ({candidates})
        QUALIFY row_number() OVER (
                PARTITION BY {entity}_pk, load_date ORDER BY n, {entity}_key NULLS LAST) = 1
            AND ({entity}_pk IS NULL OR load_date = min(load_date) OVER (PARTITION BY {entity}_pk))
    """


def link_rows(stage: str, key: str, columns: str) -> str:
    """Return SQL for a link's contents after all yearly loads."""
    return f"""
        SELECT DISTINCT {key}, {columns} FROM {stage}
        QUALIFY {key} IS NULL OR load_date = min(load_date) OVER (PARTITION BY {key})
    """


def satellite_rows(stage: str, parent_key: str, hashdiff: str, columns: str) -> str:
    """Return SQL for a satellite's contents after applying the loads of `stage` in order.

    A recursive CTE carries all previously stored rows forward to each load.
    """
    return f"""
        WITH RECURSIVE offers AS MATERIALIZED (
            SELECT DISTINCT {parent_key} AS parent, {hashdiff} AS hashdiff, load_date,
                dense_rank() OVER (ORDER BY load_date) AS load_no
            FROM {stage}),
        stored (step, parent, hashdiff, load_date) AS (
            SELECT load_no, parent, hashdiff, load_date FROM offers WHERE load_no = 1
            UNION ALL (
                WITH batch AS (
                    SELECT * FROM offers WHERE load_no = (SELECT max(step) + 1 FROM stored)),
                latest AS (
                    SELECT hashdiff FROM stored WHERE parent IN (SELECT parent FROM batch)
                    QUALIFY load_date = max(load_date) OVER (PARTITION BY parent))
                SELECT step + 1, parent, hashdiff, load_date FROM stored
                WHERE EXISTS (FROM batch)
                UNION ALL
                SELECT load_no, parent, hashdiff, load_date FROM batch
                WHERE NOT EXISTS (FROM latest WHERE latest.hashdiff = batch.hashdiff)))
        SELECT DISTINCT {columns}, load_date, record_source FROM {stage} AS offered
        WHERE {hashdiff} IS NULL OR EXISTS (
            FROM stored
            WHERE stored.hashdiff = offered.{hashdiff} AND stored.load_date = offered.load_date)
    """
