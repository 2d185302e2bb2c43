"""Semi-supervised document quality scoring by co-training (Blum and Mitchell, 1998).

One logistic classifier uses content features and another uses page metadata. In each round, Spark
scores all remaining unlabelled documents, and a sample of each classifier's confident predictions
is added to the other's training set as pseudo-labels. Finally, both classifiers are calibrated on
held-out labels and their calibrated predictions are blended into one score.

Edge cases: every row gets one score, regardless of its id. Null text is treated as empty, and null
is a category of its own. Null and conflicting labels are ignored, and duplicate labels count once.
Unless both classes have labels, all documents get the same score (0.5 if there are no labels). A
score equal to the threshold is kept. Other columns are not read. Long texts are not truncated.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
)

from forecourt.errors import InputError
from forecourt.llm.arrays import (
    from_binary_array,
    from_list_array,
    splitmix64,
    to_binary_array,
)
from forecourt.llm.bounded import sample_by_hash
from forecourt.llm.documents import deduplicate_by_doc_id, text_or_empty
from forecourt.llm.logistic import Logistic, sigmoid
from forecourt.llm.quality_views import (
    N_CATEGORY_BUCKETS,
    VIEW_WIDTHS,
    extract_content_features,
    extract_metadata_features,
)
from forecourt.llm.workers import map_batches, map_chunks
from forecourt.llm.workspace import Workspace

_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_CALIBRATION_FRACTION = 0.25
_VIEW_RIDGE, _CALIBRATION_RIDGE = 0.05, 1.0
_IDENTITY_CALIBRATION = Logistic(np.array([1.0, 0.0]))
_EQUAL_WEIGHT_BLEND = Logistic(np.array([0.5, 0.5, 0.0]))


@dataclass(frozen=True)
class CoTraining:
    """Co-train two classifiers from at most ``max_labelled`` labelled rows, sampled by id hash.

    In each of the ``rounds``, each classifier receives about ``lessons`` pseudo-labels, stratified
    to match the labelled class distribution. The teacher must predict a label with probability at
    least ``confidence``, and the student (``pupil``) must not reach that confidence for the
    opposite label. ``categories`` lists the categorical metadata columns.
    """

    categories: tuple[str, ...] = ("source", "lang")
    max_labelled: int = 10_000
    rounds: int = 3
    lessons: int = 500
    confidence: float = 0.9

    def __post_init__(self) -> None:
        if not 0.5 < self.confidence < 1 or min(self.max_labelled, self.lessons) < 1:
            raise InputError(
                "confidence must lie between 0.5 and 1, and both bounds be positive"
            )

    def fit(self, docs: DataFrame, labels: DataFrame) -> "QualityClassifier":
        """Fit the classifier. ``labels`` maps a subset of ``doc_id`` to a ``quality`` of 1 or 0."""
        valid_labels = (
            labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .filter("label IN (0, 1)")
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sample = sample_by_hash(valid_labels, "doc_id", self.max_labelled)
        schema = "doc_id long, content binary, metadata binary"
        features = map_chunks(
            deduplicate_by_doc_id(_inputs(docs, self.categories)), _featurize, schema
        )
        with Workspace(docs.sparkSession, "co-training") as workspace:
            features = workspace.table(
                features.join(broadcast(sample), "doc_id", "left")
            )
            labelled = features.filter(isnotnull("label")).toArrow().sort_by("doc_id")
            is_held_out = (
                _hash_to_uniform(labelled["doc_id"].to_numpy(), 0)
                < _CALIBRATION_FRACTION
            )
            unlabelled = features.filter(isnull("label")).drop("label")
            models, n_pseudo_labels = self._co_train(
                labelled.filter(~is_held_out), unlabelled
            )

        held_out = labelled.filter(is_held_out)
        y_true = held_out["label"].to_numpy()
        logits = {
            v: models[v].log_odds(_unpack_features(held_out[v], v))[:, None]
            for v in models
        }
        calibrators = {
            v: Logistic.fit(
                logits[v], y_true, _CALIBRATION_RIDGE, _IDENTITY_CALIBRATION
            )
            for v in models
        }
        calibrated = np.column_stack(
            [calibrators[v].log_odds(logits[v]) for v in models]
        )
        blend = Logistic.fit(
            calibrated, y_true, _CALIBRATION_RIDGE, _EQUAL_WEIGHT_BLEND
        )
        return QualityClassifier(
            self.categories, models, calibrators, blend, n_pseudo_labels
        )

    def _co_train(
        self, labelled: pa.Table, unlabelled: DataFrame
    ) -> tuple[dict[str, Logistic], dict[str, int]]:
        """Return the classifier for each view and the number of pseudo-labels it received."""
        y_true = labelled["label"].to_numpy()
        positive_rate = (y_true.sum() + 1) / (len(y_true) + 2)
        if len(np.unique(y_true)) < 2:
            prior_logit = math.log(positive_rate / (1 - positive_rate))
            constant_models = {
                v: Logistic(np.append(np.zeros(n), prior_logit))
                for v, n in VIEW_WIDTHS.items()
            }
            return constant_models, dict.fromkeys(VIEW_WIDTHS, 0)

        features = {
            view: _unpack_features(labelled[view], view) for view in VIEW_WIDTHS
        }
        labels = dict.fromkeys(VIEW_WIDTHS, y_true)
        models = {
            view: Logistic.fit(features[view], y_true, _VIEW_RIDGE)
            for view in VIEW_WIDTHS
        }
        quotas = (self.lessons * (1 - positive_rate), self.lessons * positive_rate)
        used_ids = np.empty(0, np.int64)
        for round_number in range(1, self.rounds + 1):
            pseudo_labels = self._lessons(
                unlabelled, models, quotas, used_ids, round_number
            )
            if not len(pseudo_labels):
                break
            used_ids = np.append(used_ids, pseudo_labels["doc_id"].to_numpy())
            for view in VIEW_WIDTHS:
                examples = pseudo_labels.filter(pc.field("pupil") == view)
                features[view] = np.vstack(
                    [features[view], _unpack_features(examples["features"], view)]
                )
                labels[view] = np.append(labels[view], examples["label"].to_numpy())
            models = {
                v: Logistic.fit(features[v], labels[v], _VIEW_RIDGE)
                for v in VIEW_WIDTHS
            }
        return models, {view: len(labels[view]) - len(y_true) for view in VIEW_WIDTHS}

    def _lessons(
        self,
        unlabelled: DataFrame,
        models: Mapping[str, Logistic],
        quotas: Sequence[int],
        used_ids: np.ndarray,
        round_number: int,
    ) -> pa.Table:
        """Deterministically sample confident pseudo-labels for each student view and label.

        The first scan counts the candidates, so the second can sample at a rate that fills the
        quota.
        """
        min_logit = math.log(self.confidence / (1 - self.confidence))

        def iter_candidate_masks(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[str, int, np.ndarray]]:
            is_unused = ~np.isin(batch["doc_id"].to_numpy(), used_ids)
            logits = {
                v: models[v].log_odds(_unpack_features(batch[v], v)) for v in models
            }
            for teacher, student in _OTHER_VIEW.items():
                for label, sign in enumerate((-1, 1)):
                    is_eligible = (sign * logits[teacher] >= min_logit) & (
                        sign * logits[student] > -min_logit
                    )
                    yield student, label, is_unused & is_eligible

        def count_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [
                    {"pupil": v, "label": y, "n": mask.sum()}
                    for v, y, mask in iter_candidate_masks(batch)
                ]
            )

        counts = map_batches(
            unlabelled, count_candidates, "pupil string, label long, n long"
        )
        counts = counts.groupBy("pupil", "label").sum("n").collect()
        sample_rates = {
            (student, label): quotas[label] / max(n, 1) for student, label, n in counts
        }

        def sample_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
            uniform = _hash_to_uniform(batch["doc_id"].to_numpy(), round_number)
            samples = []
            for student, label, mask in iter_candidate_masks(batch):
                selected = batch.filter(mask & (uniform < sample_rates[student, label]))
                label_columns = {
                    "pupil": pa.repeat(student, len(selected)),
                    "label": pa.repeat(label, len(selected)),
                }
                samples.append(
                    label_columns
                    | {"doc_id": selected["doc_id"], "features": selected[student]}
                )
            return pa.concat_batches(map(pa.record_batch, samples))

        schema = "pupil string, label long, doc_id long, features binary"
        return (
            map_batches(unlabelled, sample_candidates, schema)
            .toArrow()
            .sort_by("doc_id")
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted model: a classifier and Platt scaling per view, plus weights that blend the views."""

    categories: tuple[str, ...]
    views: Mapping[str, Logistic]
    scales: Mapping[str, Logistic]
    blend: Logistic
    n_pseudo_labels: Mapping[str, int]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``kept``, the quality probability ``score`` and per-view scores for each row."""
        schema = (
            "doc_id long, score double, content_score double, metadata_score double"
        )
        scores = map_chunks(_inputs(docs, self.categories), self._score, schema)
        is_kept = (col("score") >= threshold).alias("kept")
        return scores.select("doc_id", is_kept, *scores.columns[1:])

    def _score(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        logits = {
            f"{view}_score": self.scales[view].log_odds(
                self.views[view].log_odds(features)[:, None]
            )
            for view, features in _compute_views(docs).items()
        }
        logits = {
            "score": self.blend.log_odds(np.column_stack([*logits.values()]))
        } | logits
        # Round off floating-point noise: a matrix product's summation order depends on the batch.
        probabilities = {
            name: sigmoid(log_odds).round(9) for name, log_odds in logits.items()
        }
        return pa.record_batch({"doc_id": docs["doc_id"], **probabilities})


def _inputs(docs: DataFrame, categories: Sequence[str]) -> DataFrame:
    buckets = [pmod(F.hash(lit(name), name), N_CATEGORY_BUCKETS) for name in categories]
    return docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        array(*buckets).cast("array<int>").alias("categories"),
    )


def _compute_views(docs: pa.RecordBatch) -> dict[str, np.ndarray]:
    data, offsets = from_binary_array(docs["text"])
    categories = from_list_array(docs["categories"])[0].reshape(len(docs), -1)
    return {
        "content": extract_content_features(data, offsets),
        "metadata": extract_metadata_features(data, offsets, categories),
    }


def _featurize(docs: pa.RecordBatch) -> pa.RecordBatch:
    packed = {
        view: to_binary_array(
            features.ravel(), np.arange(len(features) + 1) * features[0].nbytes
        ).cast(pa.binary())
        for view, features in _compute_views(docs).items()
    }
    return pa.record_batch({"doc_id": docs["doc_id"], **packed})


def _unpack_features(packed: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    return from_binary_array(packed)[0].view(np.float16).reshape(-1, VIEW_WIDTHS[view])


def _hash_to_uniform(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash each id to a uniform value between 0 and 1, independently for each seed."""
    return splitmix64(splitmix64(ids.view(np.uint64)) + seed + 1) / 2.0**64
