"""The whole corpus pipeline, and its near-duplicate stage on texts made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from barworks.llm.shingle_join import one_of_each_group


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abdeilmnorstu", k=7)) for _ in range(2000)]
    base = [rng.choices(words, k=300) for _ in range(6)]
    rows = []
    for group, own in enumerate(base):
        for copy in range(5):
            text = list(own)
            if copy > 1:
                text[copy * 50] = "changed"  # a near copy with five other shingles
            rows.append((group * 10 + copy, " ".join(text), group))
    rows += [(100 + k, " ".join(rng.choices(words, k=200)), -1) for k in range(20)] + [(200, None, -1), (201, "", -1), (202, "two words", -1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, rank int")
    kept = one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert kept.where("rank >= 0").groupBy("rank").count().where("count = 1").count() == 6
    assert {r["doc_id"] for r in kept.where(F.col("rank") < 0).collect()} == {*range(100, 120), 200, 201, 202}
