"""Score documents with a hierarchical Pitman-Yor bigram language model.

Based on Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes" (2006). In Chinese restaurant
process terms, each context word has a restaurant whose customers are the words that follow it. These restaurants
share one parent, the root, which gets one customer for each of their tables. The root's base distribution is uniform
over the vocabulary plus one unknown word.

A blocked Gibbs sampler alternates between two distributed steps. The first samples the table count of every repeated
bigram, per tile. The second, per word, sums the table counts, resamples the root's table count, and samples the
restaurant's rate and the word's root weight. Singleton bigrams always have one table, so they are skipped. The root's
probability mass for new tables is spread uniformly, matching its mean. A token's probability is its predictive
probability averaged over the samples.
"""

from contextvars import copy_context
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.arrays import to_list_array
from feedwright.llm.frames import (
    select_texts_with_id,
    write_durable_checkpoint,
    working_tables,
)
from feedwright.llm.parcels import serialize_arrays
from feedwright.llm.seating import PitmanYorLevel
from feedwright.llm.word_pairs import CorpusCounts, EnrichedChunk, RepeatedPairs
from feedwright.scratch import scratch_scope, written_out

# ``savings`` holds customers minus tables per word, which gives table counts without scanning singleton bigrams.
TILE_STATE_SCHEMA = "tile bigint, parcel binary, savings array<struct<word bigint, as_context bigint, as_dish bigint>>"
WORD_STAT_COLUMNS = ("context_tables", "root_customers", "root_tables")
WORD_STATE_SCHEMA = """word bigint, tiles array<bigint>, context_tables bigint, root_customers bigint, root_tables bigint,
    rate float, weight float"""
SCORES_SCHEMA = "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"
ROOT_STREAM, WORD_STREAM, TILE_STREAM = range(3)


@dataclass(frozen=True)
class SamplerConfig:
    """Model hyperparameters and the number of burn-in and sampling sweeps."""

    contexts: PitmanYorLevel = PitmanYorLevel(discount=0.8, strength=10.0)
    root: PitmanYorLevel = PitmanYorLevel(discount=0.7, strength=10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "The sampler needs at least one sample, and burn_in must not be negative."
            )

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a generator that depends only on the seed and ``stream_key``, so task retries are deterministic."""
        return np.random.default_rng([self.seed, *stream_key])


@dataclass(frozen=True)
class _CorpusTotals:
    tokens: int
    words: int
    single_words: int


@dataclass(frozen=True)
class _RootDistribution:
    """Root totals for one sweep. A word's root probability is ``(weight + floor) / total_weight``."""

    customers: int
    tables: int
    floor: float
    total_weight: float


def score_documents(
    documents: DataFrame, learn_from: Column, config: SamplerConfig | None = None
) -> DataFrame:
    """Score all ``documents`` (``doc_id``, ``text``) with a model trained on the rows where ``learn_from`` is true.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end-of-document token is appended. Output columns:

    ``doc_id``, ``learned``   the document ID and whether the row was in the training set
    ``n_tokens``, ``n_known`` total and in-vocabulary token counts
    ``train_tokens``          number of tokens in the training set
    ``base_score``            baseline log10 probability under a unigram model with add-one smoothing
    ``score``, ``perplexity`` log10 probability under the model, and per-token perplexity

    The result does not depend on row order or partitioning. Null or empty text has only the end-of-document token.
    Rows with a null ID are dropped, a null ``learn_from`` is treated as false, and duplicate rows are counted and
    scored separately. With an empty training set, the unknown word has probability 1 and every score is 0. Empty
    input returns no rows.
    """
    config = config or SamplerConfig()
    flagged_df = documents.select(
        "doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learned")
    )
    with working_tables(documents.sparkSession):
        corpus = CorpusCounts(select_texts_with_id(flagged_df, "learned"))
        totals_df = corpus.vocabulary.selectExpr(
            "coalesce(sum(count), 0)", "count(*)", "count_if(count = 1)"
        )
        totals = _CorpusTotals(*totals_df.first())
        job_context = copy_context()
        # Delete the sweeps' scratch tables before scoring. Only the sampled statistics are kept until the job ends.
        with scratch_scope(documents.sparkSession):
            *stats_dfs, roots = _run_gibbs_sweeps(corpus, totals, config)
            word_stats_df, pair_stats_df = (
                job_context.run(written_out, df, "sampled-facts") for df in stats_dfs
            )
        scores_df = corpus.map_chunks(
            word_stats_df,
            pair_stats_df,
            lambda chunk: _score_chunk(chunk, totals, roots, config),
            SCORES_SCHEMA,
        )
        derived_columns = {
            "train_tokens": F.lit(totals.tokens).cast("bigint"),
            "perplexity": F.expr("pow(10, -score / n_tokens)"),
        }
        return write_durable_checkpoint(
            scores_df.withColumns(derived_columns), "language-model-scores"
        )


def _run_gibbs_sweeps(
    corpus: CorpusCounts, totals: _CorpusTotals, config: SamplerConfig
) -> tuple[DataFrame, DataFrame, list[_RootDistribution]]:
    """Return word counts and each Gibbs sample's ``WORD_STAT_COLUMNS``, bigram table counts and root distribution."""
    word_stats_df = corpus.vocabulary
    pair_stats_dfs = []
    roots = []
    words_df = corpus.vocabulary.limit(0).selectExpr(
        "word", "array(0L) AS tiles", "0F AS rate", "0F AS weight"
    )
    root = _RootDistribution(totals.words, totals.words, 0.0, 1.0)
    for sweep in range(1 + config.burn_in + config.samples):
        keep_sample = sweep > config.burn_in
        tiles_df = _resample_tiles(corpus, words_df, root, config, sweep)
        tiles_df = written_out(tiles_df, "tile-seating") if keep_sample else tiles_df
        words_df = written_out(
            _resample_words(corpus, tiles_df, root, totals, config, sweep),
            "word-seating",
        )
        root = _sample_root_distribution(words_df, totals, config, sweep)
        if keep_sample:
            sample_df = words_df.select(
                "word",
                *(F.col(name).alias(f"{name}_{sweep}") for name in WORD_STAT_COLUMNS),
            )
            word_stats_df = word_stats_df.join(sample_df, "word", "left")
            pair_stats_dfs.append(
                tiles_df.select("tile", F.lit(sweep).alias("fact"), "parcel")
            )
            roots.append(root)
    return word_stats_df.fillna(1), reduce(DataFrame.unionByName, pair_stats_dfs), roots


def _resample_tiles(
    corpus: CorpusCounts,
    words_df: DataFrame,
    root: _RootDistribution,
    config: SamplerConfig,
    sweep: int,
) -> DataFrame:
    """Sample the table count of every repeated bigram. Sweep 0 initializes it to ``count ** discount``, rounded."""

    def resample_tile(tile: pa.Table, word_state: pa.Table) -> pa.Table:
        pairs = RepeatedPairs.of(tile)
        word_state = word_state.sort_by("word")
        if sweep == 0:
            tables = np.round(pairs.counts**config.contexts.discount).astype(np.int64)
        else:
            root_probs = (
                word_state["weight"].to_numpy().astype(float) + root.floor
            ) / root.total_weight
            odds = word_state["rate"].to_numpy()[pairs.context] * root_probs[pairs.dish]
            rng = config.random(TILE_STREAM, sweep, tile["tile"][0].as_py())
            tables = config.contexts.draw_tables(pairs.counts, odds, rng)
        excess_counts = {
            name: np.bincount(
                word_indices, pairs.counts - tables, len(pairs.words)
            ).astype(np.int64)
            for name, word_indices in (
                ("as_context", pairs.context),
                ("as_dish", pairs.dish),
            )
        }
        excess_array = to_list_array(
            pa.record_batch({"word": pairs.words, **excess_counts}).to_struct_array(),
            [len(pairs.words)],
        )
        return pa.table(
            {
                "tile": tile["tile"],
                "parcel": [serialize_arrays(tables)],
                "savings": excess_array,
            }
        )

    words_by_tile = words_df.selectExpr(
        "explode(tiles) AS tile", "word", "rate", "weight"
    ).groupBy("tile")
    return (
        corpus.tiles.select("tile", "pairs")
        .groupBy("tile")
        .cogroup(words_by_tile)
        .applyInArrow(resample_tile, TILE_STATE_SCHEMA)
    )


def _resample_words(
    corpus: CorpusCounts,
    tiles_df: DataFrame,
    root: _RootDistribution,
    totals: _CorpusTotals,
    config: SamplerConfig,
    sweep: int,
) -> DataFrame:
    """Resample the root state of every repeated word. A word is in at most one row and one column of the tile grid."""
    odds = config.root.draw_rates(root.tables, config.random(ROOT_STREAM, sweep, 0)) / (
        totals.words + 1
    )

    def resample_range(words: pa.Table) -> pa.Table:
        rng = config.random(WORD_STREAM, sweep, words["range"][0].as_py())
        words = words.sort_by("word").drop_columns("range")
        customers = words["root_customers"].to_numpy()
        tables = config.root.draw_tables(customers, np.full(len(words), odds), rng)
        updated_columns = {
            "tiles": words["tiles"].cast(pa.list_(pa.int64())),
            "root_tables": tables,
            "rate": config.contexts.draw_rates(
                words["context_tables"].to_numpy(), rng
            ).astype(np.float32),
            "weight": rng.gamma(customers - config.root.discount * tables).astype(
                np.float32
            ),
        }
        return pa.table(
            {name: words[name] for name in words.column_names} | updated_columns
        )

    excess_df = tiles_df.select("tile", F.inline("savings"))
    repeated_words_df = corpus.vocabulary.filter("count > 1").unionByName(
        excess_df, allowMissingColumns=True
    )
    word_totals = (
        corpus.in_word_ranges(repeated_words_df)
        .repartition("range")
        .groupBy("range", "word")
    )
    word_totals = word_totals.agg(
        F.collect_list("tile").alias("tiles"),
        F.expr("sum(count) - coalesce(sum(as_context), 0) AS context_tables"),
        F.expr("sum(count) - coalesce(sum(as_dish), 0) AS root_customers"),
    )
    return word_totals.groupBy("range").applyInArrow(resample_range, WORD_STATE_SCHEMA)


def _sample_root_distribution(
    words_df: DataFrame, totals: _CorpusTotals, config: SamplerConfig, sweep: int
) -> _RootDistribution:
    """Complete the root's Dirichlet sample by drawing the weights for singleton words and new tables."""
    # Sum as decimal so that the result does not depend on row order.
    sums = words_df.selectExpr(
        "sum(root_customers)", "sum(root_tables)", "sum(CAST(weight AS decimal(28, 6)))"
    ).first()
    customers, tables, weight = (total or 0 for total in sums)
    customers = customers + totals.single_words
    tables = tables + totals.single_words
    shapes = [
        (1 - config.root.discount) * totals.single_words,
        config.root.strength + config.root.discount * tables,
    ]
    singleton_weight, new_table_weight = config.random(ROOT_STREAM, sweep, 1).gamma(
        shapes
    )
    return _RootDistribution(
        customers,
        tables,
        new_table_weight / (totals.words + 1),
        float(weight) + singleton_weight + new_table_weight,
    )


def _score_chunk(
    chunk: EnrichedChunk,
    totals: _CorpusTotals,
    roots: list[_RootDistribution],
    config: SamplerConfig,
) -> pa.Table:
    (word_counts, *word_stats), (pair_counts, *pair_tables) = (
        chunk.word_facts,
        chunk.pair_facts,
    )
    context_counts = word_counts[chunk.context]
    prob_sums = np.zeros(len(pair_counts))
    for sample_index, (root, tables) in enumerate(zip(roots, pair_tables, strict=True)):
        context_tables, root_customers, root_tables = word_stats[
            sample_index * len(WORD_STAT_COLUMNS) :
        ][: len(WORD_STAT_COLUMNS)]
        uniform_prob = 1 / (totals.words + 1)
        root_probs = config.root.predictive(
            root_customers, root_tables, root.customers, root.tables, uniform_prob
        )
        prob_sums += config.contexts.predictive(
            pair_counts,
            tables,
            context_counts,
            context_tables[chunk.context],
            root_probs[chunk.dish],
        )
    unigram_log_probs = np.log10((word_counts + 1) / (totals.tokens + totals.words + 1))
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "learned": chunk.learned,
            "n_tokens": chunk.lengths,
            "n_known": chunk.per_document(np.minimum(word_counts, 1)[chunk.dish]),
            "base_score": chunk.per_document(unigram_log_probs[chunk.dish]),
            "score": chunk.per_document(np.log10(prob_sums / len(roots))),
        }
    )
