"""Validate sketches against exact results and models against held-out outcomes."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest

from tests.comparison import run_duckdb_query
from tests.rows import row_multiset, to_epoch_millis, create_raw_df, collect_dicts
from vaultloom.learning import anomalies, churn, usage_segments
from vaultloom.quality.expectations import ISSUE_TITLES
from vaultloom.queries import estimates
from vaultloom.queries.catalog import QUERIES
from vaultloom.queries.sql_parts import norm, with_shared_ctes
from vaultloom.sources.feeds import (
    EVENT_FEEDS,
    MASTER,
    TRAFFIC,
    read_inputs,
    select_valid_rows,
)

APPROXIMATE_QUERIES = [
    name for name in QUERIES if name.startswith(("approx_", "learn_"))
]


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def query_exact_rows(data_dir, sql):
    return [
        tuple(row.values())
        for row in run_duckdb_query(data_dir, with_shared_ctes(sql)).to_pylist()
    ]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_estimates_are_within_five_percent(spark, large_dir):
    actual = row_multiset(estimates.approx_distinct_check(spark, large_dir))
    columns = {row[:2] for row in actual}
    assert len(columns) == 6
    assert {row[:4]: row[4] for row in actual} == {
        (feed, column, year, value_count): approx_count(distinct_count)
        for feed, column in columns
        for year, value_count, distinct_count in query_exact_rows(
            large_dir,
            f"SELECT year, count({column}), count(DISTINCT {column}) FROM ods_{feed} GROUP BY year",
        )
    }


def test_quantile_estimates_are_within_rank_error_bound(spark, large_dir):
    measures = {"payment": '"sum"', "billing": '"sum"', "traffic": "bytes_received"}
    samples = {
        (feed, year): np.array(values)
        for feed, measure in measures.items()
        for year, values in query_exact_rows(
            large_dir,
            f"""SELECT year, list({measure}::DOUBLE) FROM ods_{feed}
            WHERE {measure} IS NOT NULL GROUP BY year""",
        )
    }
    actual = row_multiset(estimates.approx_median_check(spark, large_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(v) for key, v in samples.items()
    }
    for feed, year, size, *quantiles in actual:
        values = samples[feed, year]
        for probability, estimate in zip((0.5, 0.99), quantiles):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.001) * size + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * size - 1


def test_active_users_are_within_five_percent(spark, large_dir):
    expected = query_exact_rows(
        large_dir,
        """SELECT DISTINCT month, count(*) OVER own, count(DISTINCT user_id) OVER own,
            count(DISTINCT user_id) OVER (ORDER BY month RANGE INTERVAL 11 MONTH PRECEDING)
        FROM (SELECT user_id, date_trunc('month', event)::DATE AS month FROM traffic)
        WHERE user_id IS NOT NULL WINDOW own AS (PARTITION BY month)""",
    )
    actual = row_multiset(estimates.approx_active_users(spark, large_dir))
    assert {row[:2]: row[2:] for row in actual} == {
        row[:2]: approx_count(row[2:]) for row in expected
    }


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, large_dir):
    actual = row_multiset(estimates.approx_hot_keys(spark, large_dir))
    columns = {
        "payment": ("user_id", "phone"),
        "traffic": ("user_id", "device_ip_addr"),
    }
    for feed, column in (
        (feed, column) for feed in columns for column in columns[feed]
    ):
        sql = f"SELECT {norm(column)} AS v, count(*) FROM stg_{feed} WHERE v NOT NULL GROUP BY v"
        counts = Counter(dict(query_exact_rows(large_dir, sql)))
        total = counts.total()
        reported = {row[2]: row[3:] for row in actual if row[:2] == (feed, column)}
        assert {
            value for value, count in counts.items() if count >= total / 100
        } <= reported.keys()
        for value, (estimate, value_count) in reported.items():
            assert value_count == total
            assert abs(estimate - counts[value]) <= total / 200 <= counts[value]


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, large_dir):
    users = estimates.learn_user_churn(spark, large_dir).toPandas()
    expected_labels = query_exact_rows(
        large_dir,
        """SELECT user_id, NOT bool_or(year = 2020 AND month(created_at) >= 7) FROM billing
        WHERE user_id IS NOT NULL GROUP BY 1
        HAVING bool_or(year = 2019 AND month(created_at) = 12)""",
    )
    assert sorted(zip(users.user_id, users.churned)) == sorted(expected_labels)
    num_churned = users.churned.sum()
    mean_rank = users.churn_probability.rank()[users.churned].mean()
    assert (mean_rank - (num_churned + 1) / 2) / (len(users) - num_churned) >= 0.68
    assert users.churn_probability.mean() == pytest.approx(
        users.churned.mean(), abs=0.08
    )


def test_churn_scores_do_not_leak_future_data(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    feeds = select_valid_rows(read_inputs(spark, data_dir, EVENT_FEEDS))
    master_df = MASTER.read(spark, data_dir)
    past_feeds = {feed: df.where("year < 2020") for feed, df in feeds.items()}
    full_scores_df = churn.score_churn(feeds, master_df, 2019, f"{tmp_path}/all")
    past_master_df = master_df.where("registered_at < '2020-01-01'")
    past_scores_df = churn.score_churn(
        past_feeds, past_master_df, 2019, f"{tmp_path}/past"
    )
    columns = "user_id", "churn_probability"
    assert row_multiset(past_scores_df, *columns) == row_multiset(
        full_scores_df, *columns
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_usage_segments_have_low_within_cluster_variance(spark, data_root, scale):
    users = estimates.learn_usage_segments(spark, str(data_root / scale)).toPandas()
    features = users[usage_segments.FEATURES].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled[users.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.97
    assert (
        squared_distances[users.index, users.segment].sum() <= 0.25 * (scaled**2).sum()
    )


@pytest.mark.parametrize("scale, accuracy", [("sf0.01", 0.65), ("sf0.1", 0.73)])
def test_title_predictions_meet_accuracy_on_held_out_tickets(
    spark, data_root, scale, accuracy
):
    tickets = estimates.learn_issue_title(spark, str(data_root / scale)).toPandas()
    labeled = tickets[tickets.title.isin(ISSUE_TITLES)]
    assert labeled.start_time.min().year == 2020
    assert (labeled.title == labeled.predicted_title).mean() >= accuracy
    assert tickets.predicted_title.isin(ISSUE_TITLES).all()
    by_description = tickets.groupby(
        tickets.description.fillna("").str.strip(" ").str.upper()
    )
    assert by_description.predicted_title.nunique().max() == 1


def test_detects_injected_anomalies_with_reasons(spark):
    rng, start_date = Random(3), date(2020, 1, 1)
    # (user_id, day offset) -> (upload multiplier, download multiplier, expected reason).
    injected = {
        (1, 20): (500, 1, "hijacked_device"),
        (2, 30): (100, 100, "resale"),
        (3, 40): (-1, -1, "broken_counter"),
    }

    def make_record(user_id, day):
        upload_factor, download_factor, _ = injected.get((user_id, day), (1, 1, None))
        return {
            "user_id": user_id,
            "timestamp": to_epoch_millis(datetime(2020, 1, 1) + timedelta(days=day)),
            "bytes_sent": int(upload_factor * 100**user_id * rng.uniform(1, 2)),
            "bytes_received": int(download_factor * 100**user_id * rng.uniform(10, 20)),
        }

    rows = (make_record(user_id, day) for user_id in range(1, 5) for day in range(60))
    traffic_df = TRAFFIC.sound(create_raw_df(spark, TRAFFIC, *rows))
    flagged_df = anomalies.detect_traffic_anomalies(
        traffic_df, create_raw_df(spark, MASTER, {"id": 1})
    )
    assert set(row_multiset(flagged_df, "user_id", "day", "reason")) == {
        (user_id, start_date + timedelta(days=day), reason)
        for (user_id, day), (*_, reason) in injected.items()
    }


def test_scores_short_histories_new_devices_and_many_ip_addresses(spark):
    rng = Random(5)

    def make_record(user_id, day, **overrides):
        return {
            "user_id": user_id,
            "timestamp": to_epoch_millis(datetime(2020, 1, 1) + timedelta(days=day)),
            "device_id": "d001",
            "device_ip_addr": f"10.0.0.{user_id}",
            "bytes_sent": int(rng.lognormvariate(10 + user_id % 3, 1)),
            "bytes_received": int(rng.lognormvariate(12 + user_id % 3, 1)),
        } | overrides

    history_lengths = {1: 1, 2: 80, 3: 80, 4: 30} | {
        user_id: 1 + user_id % 40 for user_id in range(5, 105)
    }
    rows = [
        make_record(user_id, day)
        for user_id, num_days in history_lengths.items()
        for day in range(num_days)
    ]
    num_normal_days = len(rows)
    rows.append(make_record(1, 90, bytes_sent=-1))
    rows.append(make_record(2, 90, device_id="d007"))
    rows.append(make_record(3, 90, device_ip_addr="203.0.113.9"))
    rows += [make_record(4, 90, device_ip_addr=f"198.51.100.{n}") for n in range(6)]
    traffic_df = TRAFFIC.sound(create_raw_df(spark, TRAFFIC, *rows))
    master_df = create_raw_df(spark, MASTER)

    daily_df = anomalies.aggregate_daily_usage(traffic_df)
    scored_df = anomalies.score_days(
        daily_df, anomalies.compute_usage_baselines(daily_df, master_df)
    )
    assert scored_df.where("download_score IS NOT NULL").count() == num_normal_days + 4
    flags = row_multiset(
        anomalies.flag_anomalous_days(scored_df), "user_id", "day", "reason"
    )
    injected_flags = {
        user_id: reason for user_id, day, reason in flags if day == date(2020, 3, 31)
    }
    assert injected_flags == {
        1: "broken_counter",
        2: "hijacked_device",
        3: "hijacked_device",
        4: "resale",
    }
    assert len(flags) - len(injected_flags) <= num_normal_days / 200


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_estimates_handle_edge_case_and_empty_inputs(spark, odd_dir, empty_dir, name):
    edge_case_df, empty_df = (
        QUERIES[name].run(spark, data_dir) for data_dir in (odd_dir, empty_dir)
    )
    assert all(
        row[edge_case_df.columns[-1]] is not None for row in collect_dicts(edge_case_df)
    )
    assert empty_df.dtypes == edge_case_df.dtypes
    assert empty_df.isEmpty()
