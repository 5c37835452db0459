"""Train, persist and evaluate a logistic regression on a ``features`` vector and a boolean ``label``."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from rollmatch.frames import filter_not_null, create_literal_df
from rollmatch.sources.commits import CommitLog
from rollmatch.sources.tables import Store
from rollmatch.workspace import materialize

DEFAULT_PROBABILITY = 0.5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Classifier:
    """A binary classifier. If the training data lacked either class, ``model`` is None and every score is 0.5."""

    model: LogisticRegressionModel | None

    @classmethod
    def train(cls, examples: DataFrame, store: Store, regularization: float) -> Self:
        """Fit on the labelled examples, using ``weight`` if present, then save the model and return it reloaded.

        Duplicate examples are merged first and their weights summed, so each iteration reads far fewer rows.
        """
        weight = F.sum("weight" if "weight" in examples.columns else lit(1.0)).alias(
            "weight"
        )
        label = col("label").cast("double").alias("label")
        training_df = materialize(
            filter_not_null(examples, "label").groupBy("features", label).agg(weight)
        )
        if not all(_count_labels(training_df)):
            return cls(None)
        model = LogisticRegression(
            regParam=regularization, weightCol="weight", maxIter=50, tol=1e-4
        ).fit(training_df)
        commit_log = _model_versions(store)
        with commit_log.writing(0, commit_log.upcoming()) as model_dir:
            model.save(model_dir)
        return cls.load(store)

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the most recently saved model from ``store``."""
        live_versions = _model_versions(store).live()
        if not live_versions:
            raise FileNotFoundError(f"No saved model in {store.path}")
        return cls(LogisticRegressionModel.load(live_versions[0].path))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace ``features`` with ``output_col``, the predicted probability of the positive class."""
        passthrough_cols = [column for column in df.columns if column != "features"]
        if self.model is None:
            return df.select(
                *passthrough_cols, lit(DEFAULT_PROBABILITY).alias(output_col)
            )
        return self.model.transform(df).select(
            *passthrough_cols, vector_to_array(col("probability"))[1].alias(output_col)
        )


def report_holdout_metrics(holdout_df: DataFrame, score_col: str, store: Store) -> None:
    """Save and log the holdout label counts and ROC AUC. The AUC is null unless both classes are present."""
    labelled_df = filter_not_null(holdout_df, "label").select(
        score_col, col("label").cast("double")
    )
    label_counts = _count_labels(labelled_df)
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(labelled_df)
        if all(label_counts)
        else None
    )
    metrics = {**label_counts.asDict(), "area_under_roc": auc}
    log.info("Quality on held-out examples: %s", metrics)
    metrics_df = create_literal_df(holdout_df.sparkSession, [metrics])
    store.table("quality").replace(
        metrics_df.withColumn("area_under_roc", col("area_under_roc").cast("double"))
    )


def _model_versions(store: Store) -> CommitLog:
    return CommitLog(store.spark, store.path_of("model"))


def _count_labels(labelled_df: DataFrame) -> Row:
    label = col("label")
    return labelled_df.select(
        count_if(label == 1).alias("n_true"), count_if(label == 0).alias("n_false")
    ).first()
