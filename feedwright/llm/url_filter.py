"""Allow or block URLs by rule, falling back to logistic regression. Uses only built-in DataFrame functions.

Features are hashed character n-grams of the host and path. Spark computes the loss and gradient over the labelled
URLs, so only vectors with one value per hash bucket are exchanged with the optimiser on the driver.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
LOSS_INDEX = -1


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of the given ``lengths``, hashed into ``buckets``. An extra final bucket holds the intercept."""

    lengths: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 14

    def __call__(self) -> Column:
        """Return bucket indices, including duplicates, for ``host`` and ``path`` padded with start and end markers."""

        def hash_ngrams(column_name: str, length: int) -> Column:
            padded = F.concat(F.lit("^"), F.col(column_name), F.lit("$"))
            ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
            return F.transform(
                ngrams,
                lambda ngram: F.pmod(
                    F.hash(F.lit(column_name), ngram), F.lit(self.buckets)
                ),
            )

        return F.concat(
            *(
                hash_ngrams(column_name, length)
                for column_name in ("host", "path")
                for length in self.lengths
            )
        )


@dataclass(frozen=True)
class UrlModel:
    """A fitted classifier with one weight per bucket plus the intercept."""

    features: NgramFeatures
    weights: np.ndarray

    def with_probability(self, urls: DataFrame) -> DataFrame:
        """Add ``block_probability`` to a DataFrame with ``host`` and ``path`` columns."""
        features_df = urls.select(
            F.struct("*").alias("url"), self.features().alias("buckets")
        )
        scored_df = features_df.select(
            "url", _sigmoid(_margin(self.weights)).alias("probability")
        )
        return scored_df.select(
            F.col("url")
            .withField("block_probability", F.col("probability"))
            .alias("url")
        ).select("url.*")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path`` parsed from ``url``. Both are empty if the URL has no ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract("url", HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest ``rule`` matching ``host`` and ``path``, and its ``verdict``. Ties go to the first listed."""
    host, path = F.col("host"), F.col("path")
    candidates = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(*candidates, F.lit(None).cast("array<string>"))
    return urls.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def label_with_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``url`` and ``blocked`` for pages that match a rule, to train a model that generalises to other URLs."""
    matched_df = with_matching_rule(
        with_host_and_path(pages.select("url")), rules
    ).filter("rule IS NOT NULL")
    return matched_df.selectExpr("url", "verdict = 'block' AS blocked")


def fit_url_model(
    labelled_df: DataFrame,
    features: NgramFeatures | None = None,
    max_examples: int = 10_000,
    penalty: float = 1e-4,
    iterations: int = 20,
) -> UrlModel:
    """Fit a logistic regression model on ``labelled_df`` (``url``, ``blocked``) with an L2 ``penalty``.

    Intended for small inputs. Rows are deduplicated by host, path and label, then capped at the ``max_examples`` with
    the smallest hashes. Rows with a null label are ignored; with no labelled rows, every probability is 0.5.
    """
    features = features or NgramFeatures()
    urls = with_host_and_path(
        labelled_df.selectExpr("url", "double(blocked) AS label")
    ).filter("label IS NOT NULL")
    distinct_df = urls.select("host", "path", "label").distinct()
    sample_df = distinct_df.orderBy(F.xxhash64("host", "path"), "label").limit(
        max_examples
    )
    training_df = sample_df.select("label", features().alias("buckets")).persist()
    try:
        num_examples = max(training_df.count(), 1)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _compute_loss_and_gradient(training_df, weights)
            return (
                loss / num_examples + penalty * weights @ weights / 2,
                gradient / num_examples + penalty * weights,
            )

        return UrlModel(
            features,
            minimise_lbfgs(objective, np.zeros(features.buckets + 1), iterations),
        )
    finally:
        training_df.unpersist()


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each page's ``url``.

    A matching rule determines the verdict. If none matches, it is ``block`` when the probability exceeds the threshold
    and ``allow`` otherwise. Null or malformed URLs are classified with an empty host and path. Rows with a null id and
    duplicate rows are classified like any other, and empty input yields no rows.
    """
    scored_df = model.with_probability(
        with_matching_rule(with_host_and_path(pages.select("page_id", "url")), rules)
    )
    predicted_verdict = F.when(
        F.col("block_probability") > threshold, "block"
    ).otherwise("allow")
    return scored_df.drop("url").withColumn(
        "verdict", F.coalesce("verdict", predicted_verdict)
    )


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking on a strictly convex ``objective`` that returns its value and gradient."""
    value, gradient = objective(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while len(history) < iterations and np.linalg.norm(gradient) > 1e-5:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + step))[
            0
        ] > value + 1e-4 * gradient @ step + 1e-9:
            step /= 2
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(
    vector: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        vector = vector * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        vector = vector + step * (
            alphas.pop() - gradient_delta @ vector / (step @ gradient_delta)
        )
    return vector


def _feature_value() -> Column:
    """Return the value of each n-gram, normalised so that long URLs do not outweigh short ones."""
    return 1 / F.sqrt(F.greatest(F.size("buckets"), F.lit(1)))


def _margin(weights: np.ndarray) -> Column:
    # Spark constant-folds the JSON string into one array, which is much faster to plan than one literal per weight.
    # The array appears in every query plan description, so single precision halves their size.
    weight_array = F.from_json(
        F.lit(f"[{','.join(map(str, weights[:-1].astype(np.float32)))}]"),
        "array<float>",
    )
    weight_sum = F.aggregate(
        "buckets", F.lit(0.0), lambda acc, bucket: acc + F.get(weight_array, bucket)
    )
    return weight_sum * _feature_value() + float(weights[-1])


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _compute_loss_and_gradient(
    training_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the logistic loss and its gradient in one aggregation, summing the loss under ``LOSS_INDEX``."""
    margin, label = F.col("margin"), F.col("label")
    residuals_df = training_df.withColumn("margin", _margin(weights)).select(
        "buckets",
        _feature_value().alias("value"),
        (_sigmoid(margin) - label).alias("residual"),
        (
            F.greatest(margin, F.lit(0))
            + F.log1p(F.exp(-F.abs(margin)))
            - label * margin
        ).alias("loss"),
    )
    intercept_index = len(weights) - 1
    exploded_df = residuals_df.withColumn(
        "slot",
        F.expr(f"explode(concat(buckets, array({intercept_index}, {LOSS_INDEX})))"),
    )
    contribution_sql = f"CASE slot WHEN {LOSS_INDEX} THEN loss WHEN {intercept_index} THEN residual ELSE residual * value END"
    sums = np.zeros(len(weights) + 1)
    for slot, total in (
        exploded_df.groupBy("slot").agg(F.expr(f"sum({contribution_sql})")).collect()
    ):
        sums[slot] = total
    return sums[LOSS_INDEX], sums[:LOSS_INDEX]
