"""Queries that run each corpus operator with its production settings on the full tables in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.decontamination import Contamination
from feedwright.llm.embedding_dedup import embedding_groups
from feedwright.llm.language_model import score_documents
from feedwright.llm.mixing import MixPlan, plan_mix, round_robin_weights
from feedwright.llm.personal_data import PII_TYPES, TERM_KIND, PiiSanitiser
from feedwright.llm.quality import QualityModel, fit_quality_model
from feedwright.llm.simhash import simhash_groups
from feedwright.llm.token_counts import count_section_tokens, split_sentences
from feedwright.llm.token_shards import write_token_shards
from feedwright.llm.url_filter import (
    UrlRule,
    fit_url_model,
    classify_urls,
    label_with_rules,
)
from feedwright.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
MIN_QUALITY = 0.7
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the one fold out of ``n_folds`` that is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 2


def plan_default_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix with the same total word count as the input, using the default source weights and epoch cap."""
    return plan_mix(
        documents, round_robin_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )


def fit_default_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model, holding out the labels of a quarter of the documents."""
    return fit_quality_model(documents, labels.filter(~is_held_out(4)))


def compute_shard_checksums(documents: DataFrame) -> DataFrame:
    """Write the documents as token shards, then read back each one's offset, checksum and shard directory."""
    shards = write_token_shards(
        documents, new_scratch_path(documents.sparkSession, "token-shards")
    )
    return shards.documents(packed=True).select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        F.lit(shards.folder).alias("folder"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, and the target for its source."""
    documents = read_table(spark, data_dir, "documents")
    return plan_default_mix(documents).shares(documents)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by a benchmark 10-gram, and a hash of the matched item ids."""
    contamination = Contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.per_document().selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.93, its duplicate group, and whether it is kept."""
    groups = embedding_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its duplicate group at Hamming distance <= 3."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and its breakdown by sentence."""
    return count_section_tokens(
        read_table(spark, data_dir, "documents"), split_sentences()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets ``MIN_QUALITY``."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_default_quality_model(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id", is_held_out(4).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def token_shard_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset and checksum, read back from newly written token shards."""
    return compute_shard_checksums(read_table(spark, data_dir, "documents")).drop(
        "folder"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by type, a hash of its PII spans, and all spans including revealing terms."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.`end`)), ',')"

    pii_spans_expr = f"filter(spans, span -> span.kind <> '{TERM_KIND}')"
    sanitised = PiiSanitiser(read_table(spark, data_dir, "documents")).documents()
    return sanitised.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{pii_type.name}'))) AS n_{pii_type.name}"
            for pii_type in PII_TYPES
        ),
        f"sha2({format_spans_sql(pii_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its matching URL rule, falling back to a model trained on the rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, fit_url_model(label_with_rules(pages, URL_RULES))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a language model trained on six of seven folds."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), learn_from=~is_held_out(7)
    )
    return scores.selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
