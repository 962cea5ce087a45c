"""Quality scores by vote of the nearest labelled documents in a latent semantic space.

Terms are pairs of neighbouring bytes, hashed, with a few figures on length and repetition: they
see words, case, punctuation and debris alike in any language. A singular value
decomposition of a bounded labelled sample gives the latent space. The labelled vectors are
broadcast, and every document is compared with all of them by exact matrix products,
a block at a time. Its nearest neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.labelled import labelled_sample
from barworks.llm.quality_rules import repeated_words
from barworks.llm.textblocks import TextBlock, text_blocks

#: Labelled documents per class that the model is fitted on, and that vote.
LABELLED_PER_CLASS = 2000
PAIR_TERMS, LENGTH_TERMS = 2000, 40
DIMENSIONS = 48
NEIGHBOURS = 15


def term_weights(block: TextBlock) -> np.ndarray:
    """Square roots of the shares of each term, one row per text."""
    n, data = len(block), block.data.astype(np.uint32)
    pairs = (data[:-1] << np.uint32(8) | data[1:]) * np.uint32(2654435761) >> np.uint32(8)
    rows = np.repeat(np.arange(n), np.diff(block.bounds))[:-1]
    counts = np.bincount(rows * PAIR_TERMS + pairs % PAIR_TERMS, minlength=n * PAIR_TERMS).reshape(n, PAIR_TERMS)
    lengths = np.diff(block.bounds)
    length = np.zeros((n, LENGTH_TERMS), np.float32)
    length[np.arange(n), np.log2(lengths + 1).astype(int)] = 0.2
    repeated = repeated_words(block, block.word_hashes()) / np.maximum(block.word_counts, 1)
    shares = np.sqrt(counts / np.maximum(lengths, 1)[:, None])
    return np.hstack([shares, length, 0.5 * repeated[:, None]]).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class LatentVotes:
    """The latent space of a labelled sample, with its documents as voters."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.mean = terms.mean(0)
        centred = terms - self.mean
        _, vectors = np.linalg.eigh(centred.T @ centred)
        self.axes = vectors[:, -DIMENSIONS:].astype(np.float32)
        self.voters = _unit(centred @ self.axes)

    def __call__(self, terms: np.ndarray) -> np.ndarray:
        """A score from 0 to 1 for each row, higher where label 1 is likelier."""
        similar = _unit((terms - self.mean) @ self.axes) @ self.voters.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(similar, nearest, 1), 1e-3) ** 4
        return (weight * self.labels[nearest]).sum(1) / weight.sum(1)


def fit_votes(sample: DataFrame) -> LatentVotes | None:
    """The voters of a labelled sample with ``text`` and ``label``, or None if it has no rows."""

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch):
                terms = pa.array([row.tobytes() for row in term_weights(block)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), terms], names=["label", "terms"])

    rows = sample.select("label", "text").mapInArrow(weights, "label int, terms binary").toArrow()
    if not rows.num_rows:
        return None
    terms = np.stack([np.frombuffer(t.as_py(), np.float32) for t in rows["terms"]])
    return LatentVotes(terms, rows["label"].to_numpy())


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    A third of the documents, by checksum of doc_id, is held out: their labels are never used.
    Only texts enter a score. Empty and null texts are scored by their length
    term. Without any label, every score is 0.5. A null doc_id is not held out.
    """
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    votes = fit_votes(labelled_sample(documents, labels.where(third != 1), "quality", LABELLED_PER_CLASS))
    model = documents.sparkSession.sparkContext.broadcast(votes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch):
                scores = model.value(term_weights(block)) if model.value else np.full(len(block), 0.5)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(scores, pa.float64())], names=["doc_id", "held_out", "score"]
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "text")
    scored = rows.mapInArrow(score, f"doc_id {id_type}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
