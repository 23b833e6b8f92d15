"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the word budget proportional to its weight. A source that would need more than
``max_epochs`` passes is capped, and its excess is redistributed to the others by weight until all targets are feasible.
For example, a target of 2.4 epochs includes every document twice, plus an extra copy of the first documents in seeded
hash order that make up 0.4 of the source's words. One final document is chosen to close the remaining gap. The plan
has one row per source, so applying it does not shuffle any text as long as the plan can be broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.frames import write_durable_checkpoint, working_tables
from feedwright.operators.lookup import lookup
from feedwright.operators.ordering import quantile_range_id, with_group_positions
from feedwright.scratch import written_out

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLE_HASH_BITS = 63
BITS_PER_LEVEL = 8

WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. The ``None`` key matches the null source."""
    weights_by_key = {
        "1" if name is None else f"0{name}": float(weight)
        for name, weight in weights.items()
    }

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(F.lit(part) for entry in weights_by_key.items() for part in entry)
        ).cast("map<string, double>")
        return sources_df.withColumn(
            "weight",
            F.coalesce(F.try_element_at(weight_map, "source_key"), F.lit(default)),
        )

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        range_id = quantile_range_id(sources_df, "source_key")
        ranked_df = with_group_positions(
            sources_df.withColumn("mix", F.length("source_key") > 0),
            ["mix"],
            "source_key",
            range_id,
        )
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        return ranked_df.select(
            *sources_df.columns,
            F.get(F.lit(list(map(float, weights))), weight_index).alias("weight"),
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sources`` holds each source's ``weight``, and its ``source_size`` and ``target`` in words."""

    sources: DataFrame
    seed: int

    def shares(self, documents: DataFrame) -> DataFrame:
        """Return each document's allocation.

        Columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (in words), ``copies`` and ``source``.
        """
        return self._with_copies(
            documents.select("doc_id", "source", _word_count().alias("size"))
        ).selectExpr(
            "row.doc_id",
            "row.size",
            "source_size",
            "target",
            "copies * row.size AS taken",
            "copies",
            "row.source",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per planned copy of each document and all columns preserved."""
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return self._with_copies(documents).select("row", repeats).select("row.*")

    def _with_copies(self, documents: DataFrame) -> DataFrame:
        keyed_df = documents.select(
            F.struct("*").alias("row"), *_source_key_and_sample_hash(self.seed)
        )
        joined_df = lookup(
            keyed_df, self.sources, ["source_key"], spread_by="draw", how="inner"
        )
        return joined_df.withColumn(
            "copies",
            F.expr("whole_epochs + int(draw < cut_draw OR draw <=> closing_draw)"),
        )


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the total word count of ``documents`` (``doc_id``, ``text``, ``source``).

    Documents are never split, so a source can miss its target by up to half a document, though usually by far less.
    The result depends on the seed, but not on row order or partitioning.

    A null source is treated like any other, and null or empty text has size 0. Sources with no words or no positive
    weight get no allocation. If the caps sum to less than the budget, every source stops at its cap. Rows with a
    duplicate or null ``doc_id`` are counted separately but sampled together. Empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be positive."
        )
    with working_tables(documents.sparkSession):
        sizes_df = written_out(
            documents.select(
                *_source_key_and_sample_hash(seed), _word_count().alias("size")
            ),
            "sizes",
        )
        totals_df = sizes_df.groupBy("source_key").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        sources_df = weight_fn(written_out(totals_df, "sources")).withColumns(
            {
                "weight": F.expr("greatest(double(weight), 0D)"),
                "cap": F.col("source_size") * float(max_epochs),
            }
        )
        sources_df = written_out(sources_df, "weights")
        total_words, max_doc_count = sources_df.agg(
            F.sum("source_size"), F.max("documents")
        ).first()
        targets_df = sources_df.withColumn(
            "target", _water_fill_targets(sources_df, budget_share * (total_words or 0))
        )
        targets_df = targets_df.withColumn(
            "whole_epochs",
            F.expr("coalesce(floor(try_divide(target, source_size)), 0)"),
        )
        cutoffs_df = _with_boundary_sample(
            sizes_df, _find_epoch_cutoffs(sizes_df, targets_df, max_doc_count or 0)
        )
        plan_df = targets_df.join(cutoffs_df, "source_key", "left").selectExpr(
            "source_key",
            "IF(source_key = '1', NULL, substring(source_key, 2)) AS source",
            "source_size",
            "weight",
            "target",
            "whole_epochs",
            "coalesce(cut_draw, 0) AS cut_draw",
            "closing_draw",
        )
        return MixPlan(write_durable_checkpoint(plan_df, "mix"), seed)


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def _source_key_and_sample_hash(seed: int) -> list[Column]:
    """Return a null-safe join key that sorts by source (nulls last) and a seeded hash that sets the sampling order."""
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - SAMPLE_HASH_BITS
    )
    return [
        F.expr("coalesce(concat('0', source), '1') AS source_key"),
        sample_hash.alias("draw"),
    ]


def _water_fill_targets(sources_df: DataFrame, budget: float) -> Column:
    """Compute source targets by raising the water level (words per unit weight) until no more sources are capped."""
    level = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * level
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return F.least("cap", F.col("weight") * level)
        level = next_level


def _find_epoch_cutoffs(
    sizes_df: DataFrame, targets_df: DataFrame, max_doc_count: int
) -> DataFrame:
    """Find each source's fractional-epoch hash cutoff (``cut_draw``) and the word shortfall before it (``gap``).

    This is a weighted quantile, computed by radix selection to avoid sorting a source. Each level buckets the word
    counts by the next bits of the sample hash, then descends only into the bucket that contains the cutoff.
    """
    remainder_expr = "target - whole_epochs * source_size AS wanted"
    search_df = targets_df.selectExpr(
        "source_key", remainder_expr, "0L AS bucket"
    ).filter("wanted > 0")
    n_levels = max_doc_count.bit_length() // BITS_PER_LEVEL
    shifts = [
        SAMPLE_HASH_BITS - BITS_PER_LEVEL * level for level in range(n_levels + 1)
    ]
    source_window = Window.partitionBy("source_key").orderBy("bucket")
    for parent_shift, child_shift in zip(shifts, [*shifts[1:], 0], strict=True):
        joined_df = lookup(
            sizes_df,
            search_df.drop("size"),
            ["source_key"],
            spread_by="draw",
            how="inner",
        )
        buckets_df = (
            joined_df.filter(f"shiftright(draw, {parent_shift}) = bucket")
            .groupBy(
                "source_key",
                "wanted",
                F.shiftright("draw", child_shift).alias("bucket"),
            )
            .agg(F.sum("size").alias("size"))
            .withColumn(
                "wanted",
                F.col("wanted") - (F.sum("size").over(source_window) - F.col("size")),
            )
        )
        search_df = written_out(
            buckets_df.filter("wanted > 0 AND wanted <= size"), "quantile"
        )
    return search_df.selectExpr("source_key", "bucket AS cut_draw", "wanted AS gap")


def _with_boundary_sample(sizes_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Add ``closing_draw``, the sample hash at or after the cutoff whose word count is closest to the gap.

    It is null if no candidate would bring the source closer to its target.
    """
    candidates_df = lookup(
        sizes_df, cutoffs_df, ["source_key"], spread_by="draw", how="inner"
    ).filter("draw >= cut_draw")
    deviations_df = candidates_df.groupBy(*cutoffs_df.columns, "draw").agg(
        F.expr("abs(sum(size) - gap) AS miss")
    )
    best_candidate = F.expr(
        "min_by(draw, struct(miss, draw)) FILTER (WHERE miss < gap) AS closing_draw"
    )
    return deviations_df.groupBy("source_key", "cut_draw").agg(best_candidate)
