"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a Spark session, the previous stage's output, and the corpus directory containing
the labels and benchmark tables. All stages except the last filter rows without modifying them.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from vaultloom.llm import (
    corpus,
    decontamination,
    exact_dedup,
    mixing,
    simhash,
    toxicity,
)
from vaultloom.llm.batches import configure_text_session
from vaultloom.session import build_session, new_scratch_path
from vaultloom.storage.folders import write_and_read_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled corpus and drop toxic documents. Empty texts are kept."""
    labels = corpus.read_toxicity_training_labels(spark, sf_dir)
    model = toxicity.train(corpus.read(spark, sf_dir, "documents"), labels)
    return toxicity.drop_toxic(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace. Null and blank texts form one duplicate group."""
    configure_text_session(spark)
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per SimHash cluster (3-word shingles, linked at Hamming distance <= 3)."""
    configure_text_session(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item. Empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document for each `epoch` it is sampled in. Empty texts are dropped."""
    return mixing.apply_mix(
        docs, corpus.plan_default_mix(docs, corpus.read(spark, sf_dir, "labels"))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read_parquet(
            stage(spark, docs, sf_dir), f"{scratch_dir}/{name}"
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the mix, which must not exist yet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
