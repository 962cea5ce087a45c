"""Bounded samples of labelled documents, to fit a classifier on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """The documents of up to ``per_class`` labelled rows of each class, with their ``label``.

    Rows are chosen by a hash of their doc_id, so a sample does not change between
    runs. Only these few ids are broadcast, and texts are not shuffled.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = known.where("label = 0").orderBy(order).limit(per_class).union(
        known.where("label = 1").orderBy(order).limit(per_class)
    )
    return documents.join(F.broadcast(chosen.distinct()), "doc_id")
