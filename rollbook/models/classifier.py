"""Logistic regression on low-cardinality features, shared by the forecast models.

Training rows are first aggregated into a count per combination of features and label. The optimiser
then iterates over a small weighted table instead of the full voter roll. Because the counts are
exact, the fit does not depend on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, floor

from rollbook.frames import create_arrow_dataframe
from rollbook.operators.numbering import with_exclusive_prefix_sum
from rollbook.storage.scratch import checkpoint

SCORE_DIGITS = 6

# Ridge penalty strength, as an equivalent number of examples. It only matters on small datasets.
PRIOR_EXAMPLES = 5.0


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(array(*[col(name).cast("double") for name in features]))


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its ordered feature columns."""

    features: Sequence[str]
    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], classes: int = 2
    ) -> Classifier:
        """Fit to ``label``, adding one all-zero row per class so unseen classes stay possible."""
        columns = [*features, "label"]
        counts = train_df.groupBy(
            *[col(name).cast("double") for name in columns]
        ).count()
        pseudocounts = [
            (*[0.0] * len(features), float(label), 1) for label in range(classes)
        ]
        counts = counts.union(
            create_arrow_dataframe(train_df.sparkSession, pseudocounts, counts.schema)
        )
        counts = checkpoint(
            counts.repartition(*columns).sortWithinPartitions(*columns, "count")
        )
        penalty = PRIOR_EXAMPLES / counts.agg(F.sum("count")).first()[0]
        estimator = LogisticRegression(weightCol="count", regParam=penalty, tol=1e-5)
        return cls(
            features,
            estimator.fit(counts.withColumn("features", _feature_vector(features))),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``chances``, an array column of class probabilities."""
        scored = self.model.transform(
            df.withColumn("features", _feature_vector(self.features))
        )
        return scored.select(
            *df.columns, vector_to_array("probability").alias("chances")
        )


def _count_concordant_pairs(scored: DataFrame, outcome: str) -> dict[str, float]:
    """For ``score`` and ``baseline``, count the pairs in which a positive outranks a negative.

    Ties count as 0.5. Rows are aggregated by value before ranking.
    """
    score_cols = [
        col(name).cast("double").alias(name) for name in ("score", "baseline")
    ]
    class_counts = (
        scored.unpivot(outcome, score_cols, "measure", "value")
        .groupBy("measure", "value")
        .agg(count_if(outcome).alias("hits"), count_if(~col(outcome)).alias("misses"))
    )
    bucket = floor(col("value") * 1000)
    ranked = with_exclusive_prefix_sum(
        class_counts, ["measure"], bucket, ["value"], col("misses")
    )
    concordant = F.sum(col("hits") * (col("before") + col("misses") / 2))
    return dict(ranked.groupBy("measure").agg(concordant).collect())


def binary_quality(scored: DataFrame, outcome: str) -> dict[str, float | None]:
    """Evaluate ``score`` against ``baseline``. ROC AUC is None unless both classes are present."""
    squared_error = (col("score") - col(outcome).cast("double")) ** 2
    count, positives, mean_squared_error, mean_score = scored.agg(
        F.count("*"), count_if(outcome), avg(squared_error), avg("score")
    ).first()
    if not count:
        return {}
    concordant = _count_concordant_pairs(scored, outcome)
    num_pairs = positives * (count - positives)
    base_rate = positives / count
    return {
        "area_under_curve": concordant["score"] / num_pairs if num_pairs else None,
        "baseline_area_under_curve": (
            concordant["baseline"] / num_pairs if num_pairs else None
        ),
        "squared_error": mean_squared_error,
        "constant_squared_error": base_rate * (1 - base_rate),
        "mean_score": mean_score,
        "observed_share": base_rate,
    }
