"""Predict user churn.

The users billed in December form that year's cohort. A user has churned if they have no charge in
the second half of the following year. A logistic regression is trained on earlier cohorts, using
features from each cohort's year.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    expr,
    isnotnull,
    lead,
    lit,
    log,
    log1p,
    row_number,
    when,
)

from vaultloom.functions.hashing import normalize
from vaultloom.operators.frames import literal_rows, combine_summaries, union_by_name
from vaultloom.session import checkpoint
from vaultloom.sources.feeds import EVENT_FEEDS, FEEDS, Inputs

REGULARIZATION = 0.02

# Activity is counted from each of these months to the end of the year.
_WINDOW_START_MONTHS = {"year": 1, "half": 7, "quarter": 10, "month": 12}

# Maps each activity to its source feed and SQL filter condition.
_ACTIVITIES = {feed: (feed, "true") for feed in EVENT_FEEDS}
_ACTIVITIES["disconnect"] = "issue", "title = 'Disconnect'"


def aggregate_yearly_activity(feeds: Inputs) -> DataFrame:
    """Count events per user and year for each activity and window, such as `traffic_quarter`."""

    def count_activity(feed: str) -> DataFrame:
        month_expr = f"month({FEEDS[feed].typed_row_date})"
        count_exprs = (
            expr(
                f"count_if({condition} AND {month_expr} >= {start_month}) AS {activity}_{window}"
            )
            for activity, (source_feed, condition) in _ACTIVITIES.items()
            if source_feed == feed
            for window, start_month in _WINDOW_START_MONTHS.items()
        )
        return (
            feeds[feed]
            .where(isnotnull("user_id"))
            .groupBy("user_id", "year")
            .agg(*count_exprs)
        )

    return combine_summaries(
        [count_activity(feed) for feed in EVENT_FEEDS], ["user_id", "year"]
    ).fillna(0)


def _build_feature_columns() -> list[Column]:
    """Build the feature columns for a user as of the end of the cohort's year."""
    is_registered = F.year("registered_at") <= col("year")
    profile_flags = (
        lit(True),
        col("is_vip"),
        normalize("billing_mode") == "PREPAID",
        normalize("legal_type") == "COMPANY",
    )
    return [
        *(
            log1p(f"{activity}_{window}")
            for activity in _ACTIVITIES
            for window in _WINDOW_START_MONTHS
        ),
        *(
            (is_registered & flag).eqNullSafe(True).cast("double")
            for flag in profile_flags
        ),
        log("active_years"),
    ]


def build_cohorts(feeds: Inputs, master_df: DataFrame) -> DataFrame:
    """Return one row per cohort `year` and `user_id`, with `features` and the `churned` label."""
    user_window = Window.partitionBy("user_id").orderBy("year")
    next_billed_year = lead(when(col("billing_half") > 0, col("year"))).over(
        user_window
    )
    return (
        aggregate_yearly_activity(feeds)
        .withColumn("churned", ~next_billed_year.eqNullSafe(col("year") + 1))
        .withColumn("active_years", row_number().over(user_window))
        .where("billing_month > 0")
        .join(master_df.withColumnRenamed("id", "user_id"), "user_id", "left")
        .select(
            "year",
            "user_id",
            "churned",
            array(*_build_feature_columns()).alias("features"),
        )
    )


def train_churn_model(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit the churn model. One all-zero example per class acts as a prior when history is short."""
    zero_features = array_repeat(lit(0.0), len(_build_feature_columns()))
    prior_rows = (
        {"churned": label, "features": zero_features} for label in (False, True)
    )
    labelled_df = union_by_name(
        [training_df, literal_rows(training_df.sparkSession, prior_rows)]
    ).select(
        col("churned").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )
    return LogisticRegression(regParam=REGULARIZATION, maxIter=30, tol=1e-5).fit(
        labelled_df
    )


def score_churn(
    feeds: Inputs, master_df: DataFrame, year: int, model_path: str
) -> DataFrame:
    """Train on the cohorts before `year`, save the model, and score that year's cohort.

    Data after `year` only determines the `churned` column; it never leaks into `churn_probability`.
    """
    cohorts_df = checkpoint(build_cohorts(feeds, master_df).where(col("year") <= year))
    train_churn_model(cohorts_df.where(col("year") < year)).save(model_path)
    current_cohort_df = cohorts_df.where(col("year") == year).withColumn(
        "features", array_to_vector("features")
    )
    probability = F.round(vector_to_array("probability")[1], 6).alias(
        "churn_probability"
    )
    scored_df = LogisticRegressionModel.load(model_path).transform(current_cohort_df)
    return scored_df.select("user_id", "churned", probability)
