"""Predict a ticket's title from its description with a bag-of-words naive Bayes classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from vaultloom.functions.hashing import normalize
from vaultloom.quality.expectations import ISSUE_TITLES

# Feature hashing keeps the model size fixed for any vocabulary and any number of languages.
NUM_HASH_FEATURES = 1 << 15
SMOOTHING = 0.1


def _with_normalized_text(issues_df: DataFrame) -> DataFrame:
    return issues_df.withColumn("text", coalesce(normalize("description"), lit("")))


def split_by_year(
    issues_df: DataFrame, cutoff_year: int
) -> tuple[DataFrame, DataFrame]:
    """Split tickets into a training set (valid title, before `cutoff_year`) and all the others."""
    is_training_row = (col("year") < cutoff_year) & col("title").isin(*ISSUE_TITLES)
    return issues_df.where(is_training_row), issues_df.where(
        ~is_training_row.eqNullSafe(True)
    )


def train_title_model(training_df: DataFrame) -> Transformer:
    """Train a model to predict `title` from `description`.

    If there is no training data, the model always predicts the first of `ISSUE_TITLES`.
    """
    if training_df.isEmpty():
        fallback_expr = f"'{ISSUE_TITLES[0]}' AS predicted_title"
        return SQLTransformer(statement=f"SELECT *, {fallback_expr} FROM __THIS__")
    title_indexer = StringIndexer(inputCol="title", outputCol="label").fit(training_df)
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=r"\P{L}+", toLowercase=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_title",
            labels=title_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(
        title_indexer.transform(_with_normalized_text(training_df))
    )


def predict_titles(model: Transformer, issues_df: DataFrame) -> DataFrame:
    """Add a `predicted_title` to each ticket, based only on its description."""
    return model.transform(_with_normalized_text(issues_df)).select(
        *issues_df.columns, "predicted_title"
    )
