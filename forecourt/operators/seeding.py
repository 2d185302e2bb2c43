"""Reproducible initial centres for k-means.

As in MLlib's k-means||, Spark samples a fixed number of weighted candidates and the centres are
chosen from them. The sample is only used for initialization; clustering runs over all points.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, when

from forecourt.functions.draws import uniform
from forecourt.operators.features import FEATURE_SLOTS
from forecourt.operators.kmeans import Clustering, Initialization, squared_distance

CANDIDATES_PER_GROUP = 900
_N_TRIALS = 12
_REFINEMENT_STEPS = 15


@dataclass(frozen=True)
class CandidateSample:
    """A sample of one group's points, weighted to represent the whole group."""

    group_no: int
    points: np.ndarray
    weights: np.ndarray

    def random_pairs(
        self, n_starts: int, rng: np.random.Generator
    ) -> list[Initialization]:
        """Sample two-centre k-means++ initializations, stratified by distance between the centres."""
        inits = []
        for stratum in range(n_starts):
            first = self._draw(1, rng)
            (distances,) = self._distances(first)
            sorted_indices = np.argsort(distances)
            cumulative_weights = (self.weights * distances)[sorted_indices].cumsum()
            threshold = (stratum + 1 - rng.random()) / n_starts * cumulative_weights[-1]
            second = self.points[
                sorted_indices[np.searchsorted(cumulative_weights, threshold)]
            ]
            inits.append(Initialization(self.group_no, np.vstack([first, second])))
        return inits

    def good_start(self, k: int, rng: np.random.Generator) -> Initialization:
        """Refine several random initializations on the sample and return the lowest-cost one."""
        trials = [self._polish(self._draw(k, rng)) for _ in range(_N_TRIALS)]
        best = min(
            trials,
            key=lambda centres: self.weights @ self._distances(centres).min(axis=0),
        )
        return Initialization(self.group_no, best)

    def _draw(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Sample ``k`` centres with k-means++, or all distinct candidates if there are fewer."""
        centres = np.empty((0, len(FEATURE_SLOTS)))
        sampling_weights = self.weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(
                        self.points, p=sampling_weights / sampling_weights.sum()
                    ),
                ]
            )
            sampling_weights = self.weights * self._distances(centres).min(axis=0)
        return centres

    def _polish(self, centres: np.ndarray) -> np.ndarray:
        for _ in range(_REFINEMENT_STEPS):
            nearest = self._distances(centres).argmin(axis=0)
            assignment_weights = (
                nearest == np.arange(len(centres))[:, np.newaxis]
            ) * self.weights
            if not assignment_weights.any(axis=1).all():
                break
            centres = (
                assignment_weights
                @ self.points
                / assignment_weights.sum(axis=1, keepdims=True)
            )
        return centres

    def _distances(self, centres: np.ndarray) -> np.ndarray:
        """Return the squared distances to all candidates, with one row per centre."""
        diffs = self.points - centres[:, np.newaxis]
        return np.einsum("cpf,cpf->cp", diffs, diffs)


def sample_candidates(
    points: DataFrame, groups: Sequence[Clustering], seed: int
) -> list[CandidateSample]:
    """Sample up to about ``CANDIDATES_PER_GROUP`` points per group of ``kmeans.summarize_groups``.

    A point's sampling probability increases with its weight and its distance from the group mean
    (Bachem, Lucic and Krause, KDD 2018), so small, distant clusters are not missed. One third of
    the probability mass is uniform, so a group with few points is included in full.
    """
    n_points = dict(points.groupBy("group_no").count().collect())
    point = [col(slot) for slot in FEATURE_SLOTS]
    weight = col("weight")

    def compute_importance(group: Clustering) -> Column:
        weight_term = weight / group.size
        distance_term = (
            weight * squared_distance(point, group.means[0]) / (group.cost or 1.0)
        )
        importance = (weight_term + distance_term + 1 / n_points[group.group_no]) / 3
        return when(col("group_no") == group.group_no, importance)

    probability = least(
        lit(1.0), CANDIDATES_PER_GROUP * coalesce(*map(compute_importance, groups))
    )
    sampled = (
        points.withColumn("chance", probability)
        .filter(uniform("candidates", seed, *FEATURE_SLOTS) < col("chance"))
        .select("group_no", *FEATURE_SLOTS, weight / col("chance"))
    )
    samples = np.array(sorted(sampled.collect()))
    group_samples = [samples[samples[:, 0] == group.group_no] for group in groups]
    return [
        CandidateSample(g.group_no, rows[:, 1:-1], rows[:, -1])
        for g, rows in zip(groups, group_samples)
    ]
