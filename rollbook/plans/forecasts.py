"""Publish a forecast together with its model and evaluation metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook.frames import create_arrow_dataframe
from rollbook.models.classifier import Classifier
from rollbook.plans.report import show
from rollbook.storage.store import Store

MODEL = "model"
FEATURES = "features"
SCORES = "scores"
QUALITY = "quality"


def publish_forecast(
    store: Store,
    classifier: Classifier,
    scores: DataFrame,
    evaluate: Callable[[DataFrame], dict[str, float | None]],
) -> DataFrame:
    """Overwrite the store's model, scores and quality table, and return the written scores.

    The ``features`` metadata entry lists the feature name for each model coefficient.
    """
    with store.change() as txn:
        txn.save(MODEL, classifier.model.save)
        txn.set_mark(FEATURES, list(classifier.features))
        txn.replace(SCORES, scores)
        metrics = evaluate(txn.written(SCORES))
        metrics_df = create_arrow_dataframe(
            store.spark, metrics.items(), "measure string, value double"
        )
        txn.replace(QUALITY, metrics_df.coalesce(1))
    show("forecast quality", metrics_df)
    return store.read(SCORES)
