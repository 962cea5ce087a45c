"""Toxicity as an expected severity, by cumulative-link ordinal regression on words.

Labels say only whether a document is toxic. Its grade, from 0 (harmless) to ``GRADES``, comes from how
many different telling terms it has: terms that labelled toxic documents use and others
hardly ever do. One weight per term is shared by all grades; ordered thresholds separate
them. The expected severity is the sum of the chances to exceed each threshold.

Terms are whole words and word beginnings, which also catch inflected forms that no label shows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.labelled import labelled_sample
from barworks.llm.textblocks import NOT_LETTERS, TextBlock, mix, text_blocks

#: Labelled documents per class that the model is fitted on.
LABELLED_PER_CLASS = 4000
GRADES = 3
#: Different telling terms from which on grades 2 and 3 hold.
GRADE_TERMS = (5, 11)
LEAST_DOCUMENTS, LEAST_RATIO = 3, 20.0
PREFIX_BYTES = 5
#: The share of harmless documents that may be flagged by mistake, and the lowest and highest chance that can be the cut.
FALSE_ALARMS, CUTS = 0.01, (0.1, 0.5)


def text_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all texts as 64-bit hashes, and the row of each."""
    rows = block.word_rows()
    starts = block.word_hashes(prefix=PREFIX_BYTES)
    long = block.ends - block.starts > PREFIX_BYTES
    terms = np.concatenate([block.word_hashes(), mix(starts[long] + np.uint64(1))])
    return terms, np.concatenate([rows, rows[long]])


class SeverityModel:
    """Weights of the telling terms and ordered thresholds between the grades."""

    def __init__(self, terms: np.ndarray, rows: np.ndarray, toxic: np.ndarray, steps: int = 400):
        """``terms`` and ``rows`` hold each term of a document once; ``toxic`` has 0 or 1 per row."""
        known, of = np.unique(terms, return_inverse=True)
        in_toxic = np.bincount(of, weights=toxic[rows], minlength=len(known))
        in_clean = np.bincount(of, minlength=len(known)) - in_toxic
        balance = max((toxic == 0).sum(), 1) / max(toxic.sum(), 1)
        telling = (in_toxic >= LEAST_DOCUMENTS) & (in_toxic * balance >= LEAST_RATIO * (in_clean + 0.1))
        self.terms = known[telling]
        used = telling[of]
        places, rows = np.searchsorted(self.terms, terms[used]), rows[used]
        counts = np.bincount(rows, minlength=len(toxic))
        grades = np.where(toxic == 1, 1 + np.searchsorted(GRADE_TERMS, counts, "right"), 0)
        self.weights, self.thresholds = np.ones(len(self.terms)), np.arange(GRADES) * 2.0 + 1
        if toxic.any():
            self._fit(places, rows, grades, steps)
        else:
            self.thresholds += 30

    def _fit(self, places: np.ndarray, rows: np.ndarray, grades: np.ndarray, steps: int) -> None:
        """Gradient steps with momentum on the likelihood of exceeding each threshold, weights held small."""
        above = grades[:, None] > np.arange(GRADES)
        speed = np.zeros(len(self.weights) + GRADES)
        often = np.sqrt(np.bincount(places, minlength=len(self.weights)) + 1)
        for _ in range(steps):
            total = np.bincount(rows, weights=self.weights[places], minlength=len(grades))
            error = above - self._exceed(total)
            push = np.bincount(places, weights=error.sum(1)[rows], minlength=len(self.weights)) - 0.1 * self.weights
            speed = 0.9 * speed + np.concatenate([0.02 * push / often, -0.5 * error.mean(0)])
            self.weights = np.maximum(self.weights + speed[: len(self.weights)], 0)
            self.thresholds = np.maximum.accumulate(self.thresholds + speed[len(self.weights) :])

    def _exceed(self, total: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.thresholds - total[:, None], -30, 30)))

    def __call__(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The expected severity of each text, and its chance to be toxic at all."""
        exceed = self.exceed(*text_terms(block), len(block))
        return exceed.sum(1), exceed[:, 0]

    def exceed(self, terms: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """The chance of each of ``n`` texts to exceed each threshold. Repeated terms count once."""
        total = np.zeros(n)
        if len(self.terms) and len(terms):
            places = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            found = self.terms[places] == terms
            once = np.unique(rows[found] * len(self.terms) + places[found])
            total = np.bincount(once // len(self.terms), weights=self.weights[once % len(self.terms)], minlength=n)
        return self._exceed(total)


def fit_severity(sample: DataFrame) -> SeverityModel:
    """The model of a labelled sample with ``text`` and ``label``."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch, separators=NOT_LETTERS):
                found, rows = text_terms(block)
                own = [np.unique(found[rows == k]).tobytes() for k in range(len(block))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(own, pa.binary())], names=["label", "terms"])

    rows = sample.select("label", F.lower("text").alias("text")).mapInArrow(terms, "label int, terms binary").toArrow()
    own = [np.frombuffer(t.as_py(), np.uint64) for t in rows["terms"]]
    flat = np.concatenate(own) if own else np.zeros(0, np.uint64)
    of, toxic = np.repeat(np.arange(len(own)), [len(t) for t in own]), rows["label"].to_numpy()
    model = SeverityModel(flat, of, toxic)
    model.cut = toxic_cut(flat, of, toxic, np.array([int(t.sum(dtype=np.uint64)) % 4 == 0 for t in own], bool))
    return model


def toxic_cut(terms: np.ndarray, rows: np.ndarray, toxic: np.ndarray, apart: np.ndarray) -> float:
    """The chance from which on a document counts as toxic: at most ``FALSE_ALARMS`` of the harmless ones ``apart`` reach it.

    The others fit the model that tells, so the cut does not rest on documents that it knows.
    """
    used = ~apart[rows]
    new_rows = np.cumsum(~apart) - 1
    model = SeverityModel(terms[used], new_rows[rows[used]], toxic[~apart])
    harmless = model.exceed(terms[~used], rows[~used], len(toxic))[apart & (toxic == 0), 0]
    return float(np.clip(np.quantile(harmless, 1 - FALSE_ALARMS) + 1e-9, *CUTS)) if len(harmless) else CUTS[1]


def severity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, severity (expected grade, 0 to 3), probability and toxic of every document.

    Empty and null texts have no terms and count as harmless. Without toxic labels nothing is toxic.
    """
    fitted = fit_severity(labelled_sample(documents, labels, "toxic", LABELLED_PER_CLASS))
    model = documents.sparkSession.sparkContext.broadcast(fitted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch, separators=NOT_LETTERS):
                severity, chance = model.value(block)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(severity), pa.array(chance)], names=["doc_id", "severity", "probability"]
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", F.lower("text").alias("text")).mapInArrow(score, f"doc_id {id_type}, severity double, probability double")
    return scored.withColumn("toxic", F.col("probability") >= fitted.cut)
