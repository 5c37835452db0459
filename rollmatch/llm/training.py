"""Shared classifier training utilities: bounded sampling of labelled documents and small-scale logistic regression."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from rollmatch.frames import filter_not_null
from rollmatch.llm.corpus import whole_text
from rollmatch.workspace import materialize


def majority_vote_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one Boolean ``label`` per ``doc_id`` by majority vote. Null labels are ignored and ties are dropped."""
    votes = filter_not_null(
        labels.select(
            "doc_id", col(label_col).cast("boolean").cast("int").alias("vote")
        ),
        "doc_id",
        "vote",
    )
    vote_shares = votes.groupBy("doc_id").agg(avg("vote").alias("share"))
    return vote_shares.where("share != 0.5").select(
        "doc_id", (col("share") > 0.5).alias("label")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` labelled ids, sampled by hash.

    The limit makes it safe to broadcast the labels, which avoids shuffling the texts.
    """
    resolved_labels = materialize(majority_vote_labels(labels, label_col))
    id_hash = xxhash64("doc_id")
    # A single task selects the lowest hashes, so prefilter to the ids that could be among them.
    is_candidate = id_hash / 2.0**64 + 0.5 <= (2 * max_rows + 100) / max(
        resolved_labels.count(), 1
    )
    sample = materialize(
        resolved_labels.where(is_candidate).orderBy(id_hash, "doc_id").limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", whole_text(), "label")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, ridge: float) -> Self:
        """Fit L2-regularised logistic regression with damped Newton steps. With no training rows, every logit is 0."""
        design = np.column_stack([features, np.ones(len(labels))])
        penalty = np.append(np.full(features.shape[1], ridge), 0.01)

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return (
                np.sum(np.logaddexp(0, logits) - labels * logits)
                + penalty @ weights**2 / 2
            )

        weights = np.zeros(design.shape[1])
        for _ in range(100):
            probs = sigmoid(design @ weights)
            hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + np.diag(
                penalty
            )
            step = np.linalg.solve(
                hessian, design.T @ (labels - probs) - penalty * weights
            )
            while loss(weights + step) > loss(weights):
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return cls(weights[:-1], weights[-1])

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.intercept
