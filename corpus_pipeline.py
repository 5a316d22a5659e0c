"""Five-stage pipeline that turns raw documents into balanced training shards.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is materialized to shared storage before the next stage starts. Every stage processes full texts
without truncation, preserves extra columns, and returns no rows for empty input. See each
operator's docstring for how it handles nulls and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from promolift.llm import decontamination, mixing, sharding, simhash, toxicity
from promolift.llm.queries import (
    N_SHARDS,
    MIX_CONFIG,
    read_corpus_table,
    training_labels,
)
from promolift.session import build_session
from promolift.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights. Texts with no words are dropped."""
    return mixing.mix_documents(docs, MIX_CONFIG)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a shard and a slot within it. Slots follow the mixing schedule."""
    return sharding.assign_shards_in_order(
        docs, N_SHARDS, mixing.training_order(docs, MIX_CONFIG)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the sharded rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, mix and shard the documents of a data folder."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    arguments = parser.parse_args()
    sharding.write_shards(run(build_session(), arguments.data), arguments.output)
