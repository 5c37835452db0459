"""Toxicity scoring using the per-word log-likelihood ratio of a toxic and a non-toxic :mod:`kneser_ney` model."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, pmod, xxhash64

from rollmatch.frames import filter_not_null
from rollmatch.llm.corpus import whole_text
from rollmatch.llm.kneser_ney import ClassLanguageModels
from rollmatch.llm.training import LogisticModel, sample_labelled_texts

CALIBRATION_FOLDS = 5
"""One in this many labelled texts is held out of the n-gram counts to calibrate the ratio on unseen texts."""


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the linear calibration that maps their log-likelihood ratio to log-odds."""

    languages: ClassLanguageModels
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 500_000,
        max_expressions: int = 250_000,
    ) -> Self:
        """Fit on the texts of at most ``max_labelled`` ids, using the ``toxic`` column of ``labels``.

        Null labels and labels with no matching document are ignored, and duplicate labels are resolved by majority
        vote. If no n-gram is discriminative, every text containing words is scored with the toxic fraction of the
        holdout set, or 0.5 if that set is empty.
        The model retains every word and every discriminative n-gram. Tasks keep the ``max_expressions`` most frequent
        entries of each table in memory and the rest are joined, so that setting trades memory against shuffle volume
        without affecting scores.
        """
        labelled_df = sample_labelled_texts(docs, labels, "toxic", max_labelled)
        is_holdout = pmod(xxhash64("text"), CALIBRATION_FOLDS) == 0
        language_models = ClassLanguageModels.fit(
            labelled_df.where(~is_holdout), max_expressions
        )

        scored_df = _with_likelihoods(
            labelled_df.where(is_holdout), language_models, keep=["doc_id", "label"]
        )
        margins_df = scored_df.groupBy("doc_id", "label").agg(
            F.max(_log_likelihood_ratio()).alias("margin")
        )
        sample = filter_not_null(margins_df, "margin").toArrow().sort_by("doc_id")
        margins = sample["margin"].to_numpy()
        is_toxic = sample["label"].to_numpy()
        mean, std = (
            (margins.mean(), max(margins.std(), 1e-6)) if len(margins) else (0.0, 1.0)
        )
        calibrator = LogisticModel.fit(
            (margins[:, None] - mean) / std, is_toxic, ridge=0.05
        )
        slope = float(calibrator.weights[0] / std)
        return cls(language_models, slope, float(calibrator.intercept - slope * mean))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``ordinary`` and ``toxic`` per-word log-likelihoods and a ``score`` in [0, 1].

        The score depends only on the document's full text. Texts are never shuffled; only words that need a table
        entry not held in task memory are. Texts with no words, including null and empty ones, get null likelihoods
        and a score of 0. Duplicate rows are preserved.
        """
        scored_df = _with_likelihoods(
            docs.select("doc_id", whole_text()), self.languages, keep=["doc_id"]
        )
        probability = 1 / (
            1 + exp(-self.slope * _log_likelihood_ratio() - self.intercept)
        )
        return scored_df.withColumn("score", coalesce(probability, lit(0.0)))


def _with_likelihoods(
    texts: DataFrame, language_models: ClassLanguageModels, keep: list[str]
) -> DataFrame:
    return language_models.mean_log_likelihoods(texts, keep).withColumnRenamed(
        "marked", "toxic"
    )


def _log_likelihood_ratio() -> Column:
    return col("toxic") - col("ordinary")
