"""Score document quality by kernel ridge regression on random Fourier features, with isotonic calibration.

Based on Rahimi and Recht, "Random Features for Large-Scale Kernel Machines" (2007). Sines and cosines of random
projections of the standardised text statistics approximate a Gaussian kernel. Each partition computes partial sums
of the normal equations, so the fit uses all labelled rows and collects one small matrix. Ridge scores are then
calibrated to probabilities by isotonic regression on their exact leave-one-out values, so no holdout set is needed.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.arrays import (
    iter_bounded_slices,
    byte_lengths,
    list_array_to_matrix,
    release_memory,
    matrix_to_list_array,
)
from feedwright.llm.frames import (
    select_texts_with_id,
    compute_gram_matrix,
    limit_arrow_batch_size,
    working_tables,
)
from feedwright.llm.text_statistics import STATISTICS, compute_text_statistics
from feedwright.operators.sizing import can_broadcast
from feedwright.scratch import written_out

# Ridge scores are binned on this grid before calibration, so at most 3,001 rows are collected to the driver.
LOWEST_SCORE = -1
HIGHEST_SCORE = 2
STEPS_PER_UNIT = 1000
# Floor the scale so that a feature with near-zero training variance does not turn small differences into large distances.
MIN_FEATURE_SCALE = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """An intercept plus features whose inner products approximate ``exp(-|x - y|**2 / 2)`` on scaled statistics."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, scales: np.ndarray, n_frequencies: int, seed: int
    ) -> "FourierFeatures":
        """Sample random frequencies for a kernel with the given length scale for each statistic."""
        return cls(
            np.random.default_rng(seed).normal(size=(len(scales), n_frequencies))
            / scales[:, None]
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        phases = statistics @ self.frequencies
        norm = math.sqrt(self.frequencies.shape[1])
        return np.column_stack(
            [np.ones(len(phases)), np.cos(phases) / norm, np.sin(phases) / norm]
        )


@dataclass(frozen=True)
class QualityModel:
    """A quality model fitted on ``examples`` training rows. Its size depends only on the number of frequencies."""

    examples: int
    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability of label 1 from the text alone. Null texts are treated as empty."""

        def probability(texts: pa.Array) -> pa.Array:
            raw_scores = np.hstack(
                [
                    self.features(statistics) @ self.weights
                    for statistics in _compute_statistics_in_batches(texts)
                ]
            )
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities)
            )

        return F.arrow_udf(probability, "double")(text)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 192,
    bandwidth: float = 1.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``labels`` (``doc_id``, ``quality``) from ``documents`` (``doc_id``, ``text``).

    With ``bandwidth`` 1, the kernel width equals a typical text's distance from the mean in feature space.

    Labels other than 0 and 1, null ids and labels with no matching document are ignored. Multiple labels for one
    document are averaged, and duplicate document rows each count. Null texts are treated as empty. If all labels are
    equal, every text gets that score. If there are no labelled documents, every text gets 0.5.
    """
    if ridge <= 0 or bandwidth <= 0:
        raise ValueError("ridge and bandwidth must be positive.")
    with working_tables(documents.sparkSession):
        with limit_arrow_batch_size(documents.sparkSession):
            examples = written_out(
                _build_training_examples(documents, labels), "quality-examples"
            )
        stddevs = examples.agg(
            *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
        ).first()
        scales = np.array([max(stddev or 0, MIN_FEATURE_SCALE) for stddev in stddevs])
        features = FourierFeatures.draw(
            scales * bandwidth * math.sqrt(len(STATISTICS)), n_frequencies, seed
        )

        def build_augmented_matrix(batch: pa.RecordBatch) -> np.ndarray:
            return np.column_stack(
                [
                    features(
                        list_array_to_matrix(batch["statistics"], len(STATISTICS))
                    ),
                    batch["label"],
                ]
            )

        gram = compute_gram_matrix(
            examples, build_augmented_matrix, 2 * n_frequencies + 2
        )
        gram_inverse = np.linalg.inv(gram[:-1, :-1] + ridge * np.eye(len(gram) - 1))
        weights = gram_inverse @ gram[:-1, -1]
        return QualityModel(
            round(gram[0, 0]),
            features,
            weights,
            *_fit_calibration(examples, features, weights, gram_inverse)
        )


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted least-squares non-decreasing fit, using the pool adjacent violators algorithm (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights, strict=True):
        total, size = value * weight, 1
        while pools and pools[-1][0] * weight >= total * pools[-1][1]:
            prev_total, prev_weight, prev_size = pools.pop()
            total, weight, size = (
                total + prev_total,
                weight + prev_weight,
                size + prev_size,
            )
        pools.append((total, weight, size))
    return np.array(
        [total / weight for total, weight, size in pools for _ in range(size)]
    )


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``statistics`` and ``label`` of each labelled row, without shuffling the text column.

    If the labels can be broadcast, join first and compute statistics only for labelled texts. Otherwise, compute
    statistics for all texts before the join.
    """
    statistics_udf = F.arrow_udf(
        lambda texts: matrix_to_list_array(
            np.vstack(_compute_statistics_in_batches(texts))
        ),
        "array<double>",
    )
    texts = select_texts_with_id(documents)
    statistics = statistics_udf("text").alias("statistics")
    valid_labels = labels.selectExpr("doc_id", "double(quality) AS quality").filter(
        "quality IN (0, 1)"
    )
    mean_labels = written_out(
        valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label")),
        "quality-labels",
    )
    if can_broadcast(mean_labels):
        return texts.join(F.broadcast(mean_labels), "doc_id").select(
            statistics, "label"
        )
    return texts.select("doc_id", statistics).join(mean_labels, "doc_id").drop("doc_id")


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ridge scores in ascending order and the calibrated probability for each."""

    def compute_leave_one_out_bin(statistics: pa.Array, label: pa.Array) -> pa.Array:
        design_matrix = features(list_array_to_matrix(statistics, len(STATISTICS)))
        leverage = np.einsum("ij,ij->i", design_matrix @ gram_inverse, design_matrix)
        scores = (design_matrix @ weights - leverage * label.to_numpy()) / (
            1 - leverage
        )
        return pa.array(
            np.round(scores.clip(LOWEST_SCORE, HIGHEST_SCORE) * STEPS_PER_UNIT).astype(
                np.int64
            )
        )

    score_bin = F.arrow_udf(compute_leave_one_out_bin, "bigint")("statistics", "label")
    bin_stats = (
        examples.groupBy(score_bin.alias("step"))
        .agg(F.avg("label"), F.count("*"))
        .collect()
    )
    bins, positive_rates, counts = np.array(sorted(bin_stats) or [(0, 0.5, 1)]).T
    return bins / STEPS_PER_UNIT, isotonic_regression(positive_rates, counts).clip(0, 1)


def _compute_statistics_in_batches(texts: pa.Array) -> list[np.ndarray]:
    batches = [
        compute_text_statistics(texts[batch_slice])
        for batch_slice in iter_bounded_slices(byte_lengths(texts))
    ]
    release_memory()
    return batches or [np.zeros((0, len(STATISTICS)))]
