"""A count-based classifier: predicts the most frequent label in the longest supported context.

Features are ordered from most to least informative, and a row's contexts are the prefixes of
that list. Training is a single aggregation and the model is a plain DataFrame.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, max_by, size, struct

from pagetrail.plans.joins import lookup_join


@dataclass(frozen=True)
class BackoffClassifier:
    """Classifier that backs off from contexts with fewer than ``min_support`` examples."""

    features: Sequence[str]
    label: str
    min_support: int

    def fit(self, examples: DataFrame) -> DataFrame:
        """Return the model: ``context, support, predicted, confidence`` per supported context."""
        label_counts = examples.groupBy(
            self._values().alias("values"), self.label
        ).count()
        most_frequent = F.max(struct("count", self.label))
        return (
            label_counts.withColumn("context", self._contexts())
            .groupBy("context", self.label)
            .agg(F.sum("count").alias("count"))
            .groupBy("context")
            .agg(
                F.sum("count").alias("support"),
                most_frequent[self.label].alias("predicted"),
                # Laplace smoothing keeps the confidence below 1 for any finite sample.
                ((most_frequent["count"] + 1) / (F.sum("count") + 2)).alias(
                    "confidence"
                ),
            )
            .where((col("support") >= self.min_support) | (size("context") == 0))
        )

    def predict(self, model: DataFrame, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``confidence``, which are null only if the training set was empty."""
        df = df.withColumn("values", self._values())
        prediction = max_by(struct("predicted", "confidence"), size("context"))
        predictions = (
            df.select("values")
            .distinct()
            .withColumn("context", self._contexts())
            .join(model, "context")
            .groupBy("values")
            .agg(prediction.alias("answer"))
            .select("values", "answer.*")
        )
        return lookup_join(df, predictions, ["values"], "left").drop("values")

    def _values(self) -> Column:
        return array(*(col(feature).cast("string") for feature in self.features))

    def _contexts(self) -> Column:
        prefixes = [
            F.slice("values", 1, length) for length in range(len(self.features) + 1)
        ]
        return explode(array(*prefixes))
