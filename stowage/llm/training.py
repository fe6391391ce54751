"""Size-bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, struct, xxhash64

from stowage.operators.joins import lookup_join
from stowage.sources.scratch import materialize


class TrainingExamples(NamedTuple):
    """Labels and their feature arrays, in a deterministic order."""

    labels: list
    features: list[np.ndarray]


@dataclass(frozen=True)
class TrainingSampler:
    """Samples up to `max_examples` whole documents with at most `max_entries` features in total.

    Sampling is stratified by class and based on a hash of the document id. Classes contribute
    about equally until they are exhausted, so rare classes are included in full, and the sample
    is independent of partitioning.
    """

    max_examples: int = 6_000
    max_entries: int = 6_000_000

    def collect(
        self, documents: DataFrame, labels: DataFrame, features: Column
    ) -> TrainingExamples:
        """Sample `labels` (`doc_id`, `label`) and collect the `features` array of each document.

        Null ids are excluded, and duplicate ids are sampled at most once.
        """
        labels = labels.select("doc_id", "label").dropna()
        class_counts = materialize(labels.groupBy("label").count())
        approx_rank_in_class = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count")
        sampled_labels = (
            lookup_join(labels, class_counts, ["label"])
            .select(approx_rank_in_class.alias("draw"), "doc_id", "label")
            .filter(col("draw") <= self.max_examples)
            .orderBy("draw", "doc_id", "label")
            .limit(self.max_examples)
        )
        running_window = Window.orderBy("draw", "doc_id").rowsBetween(
            Window.unboundedPreceding, 0
        )
        table = (
            documents.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select(
                "doc_id",
                struct("draw", "label", features.alias("features")).alias("one"),
            )
            .groupBy("doc_id")
            .agg(F.min("one").alias("one"))
            .select("doc_id", "one.*")
            .withColumn("entries", F.sum(size("features")).over(running_window))
            .filter(col("entries") <= self.max_entries)
            .select("label", "features")
            .toArrow()
        )
        feature_arrays = [row.values.to_numpy() for row in table["features"]]
        return TrainingExamples(table["label"].to_pylist(), feature_arrays)
