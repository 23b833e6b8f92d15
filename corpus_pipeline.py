"""Build training token shards from raw documents: filter, deduplicate, decontaminate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder>

The input directory contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Every stage takes ``(spark, docs,
sf_dir)``, and all but the last preserve the schema of ``docs``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from feedwright.llm.decontamination import Contamination
from feedwright.llm.queries import (
    MIN_QUALITY,
    read_table,
    compute_shard_checksums,
    plan_default_mix,
    fit_default_quality_model,
)
from feedwright.llm.simhash import drop_simhash_duplicates
from feedwright.scratch import written_out
from feedwright.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows whose quality score is below ``MIN_QUALITY``.

    The score depends only on the text, with null treated as empty. If there are no labelled documents to train on,
    all rows are kept.
    """
    model = fit_default_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() >= MIN_QUALITY) if model.examples else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Texts with no words form one cluster; rows with a null id are dropped."""
    return drop_simhash_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage or have a null id. Texts with no words are kept."""
    return Contamination(docs, read_table(spark, sf_dir, "benchmark")).clean_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the default source mix, preserving ids. A null source is treated as its own source."""
    return plan_default_mix(docs).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows with an id, including duplicates, and return their position, checksum and shard ``folder``."""
    return compute_shard_checksums(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written under ``spark.checkpoint.dir`` and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written_out(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder with documents, labels and benchmark")
    run(build_session(), parser.parse_args().input).groupBy("folder").sum(
        "n_tokens"
    ).show(truncate=False)
