"""Predicting a categorical attribute from other attributes with Spark ML.

Each listed text column becomes one hashed categorical feature "column=value"
(`FeatureHasher`), so the feature space has a fixed size whatever the number
of distinct values, and a multinomial naive Bayes model is fitted on the
labelled rows: one distributed pass of counts per (label, feature), which
scales with the data like any aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.sql import DataFrame


def fit_category_model(train: DataFrame, features: Sequence[str], label: str = "label",
                       num_features: int = 1 << 16, smoothing: float = 1.0) -> PipelineModel:
    """A fitted pipeline predicting `label` from the text columns `features`."""
    filled = train.fillna("", subset=list(features))
    indexer = StringIndexer(inputCol=label, outputCol="__label", handleInvalid="error")
    hasher = FeatureHasher(inputCols=list(features), outputCol="__features",
                           numFeatures=num_features, categoricalCols=list(features))
    nb = NaiveBayes(featuresCol="__features", labelCol="__label", predictionCol="__prediction",
                    modelType="multinomial", smoothing=smoothing)
    return Pipeline(stages=[indexer, hasher, nb]).fit(filled)


def predict_category(model: PipelineModel, rows: DataFrame, features: Sequence[str],
                     out: str = "predicted") -> DataFrame:
    """Rows with the predicted label in `out` (one of the training labels)."""
    labels = model.stages[0].labels
    scorer = PipelineModel(stages=model.stages[1:])
    scored = scorer.transform(rows.fillna("", subset=list(features)))
    back = IndexToString(inputCol="__prediction", outputCol=out, labels=labels)
    return back.transform(scored)
