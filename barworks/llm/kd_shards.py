"""K-d tree partitioning: shards of nearly equal bytes whose documents share their metadata.

The tree starts with all documents. Each node is cut across its widest metadata
dimension at the weighted median, until every leaf has the bytes of one shard.
Medians come from running totals over range-partitioned rows, so no node, however
large, has to fit into one task. Everything runs on DataFrame operations, and texts never
leave the first scan: only their size and checksums are shuffled.

Copies of a text share one point of the metadata space and follow each other in
every dimension. A cut moves to the edge of a group of copies if the shards stay
balanced; it divides only groups that are too large for that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.ordering import staged, with_total_before

#: How far a cut may move to keep copies together, as a share of one shard's bytes. It may always move by one document.
COPY_TOLERANCE = 0.01


def text_axis(column: str) -> Column:
    """A string as a number that grows in alphabetical order, from its first six bytes; null is lowest."""
    digits = F.rpad(F.hex(F.substring(F.encode(F.col(column), "UTF-8"), 1, 6)), 12, "0")
    return F.coalesce(F.conv(digits, 16, 10).cast("double"), F.lit(-1.0))


def _by_node(values: dict[int, Column | float]) -> Column:
    """The value of a row's node. The nodes of a level are at most as many as the shards."""
    cases = [F.when(F.col("node") == node, value) for node, value in values.items()]
    return F.coalesce(*cases)


def kd_leaves(points: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """``points`` with the column ``shard``, from 0 to ``shards`` - 1.

    ``points`` needs ``size``, ``copy_key`` (equal for copies only) and the numeric
    ``dimensions``, equal for copies too. Other columns only break ties.
    """
    columns = points.columns
    rest = [c for c in columns if c not in (*dimensions, "copy_key", "node")]
    leaves = {1: shards}
    spans: dict[str, float] = {}
    rows = staged(points.withColumn("node", F.lit(1)), "kd")
    while any(n > 1 for n in leaves.values()):
        edges = [f(d).alias(f"{f.__name__}_{k}") for k, d in enumerate(dimensions) for f in (F.min, F.max)]
        nodes = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("size"), *edges).collect()}
        if not nodes:
            break
        width = {n: [r[f"max_{k}"] - r[f"min_{k}"] for k in range(len(dimensions))] for n, r in nodes.items()}
        spans = spans or {d: width[1][k] or 1.0 for k, d in enumerate(dimensions)}
        widest = {n: max(dimensions, key=lambda d: w[dimensions.index(d)] / spans[d]) for n, w in width.items()}
        ordered = with_total_before(
            rows.withColumn("axis", _by_node({n: F.col(d) for n, d in widest.items()})),
            ["node"], ["axis", "copy_key", *rest], F.col("size"), "before",
        )
        ordered = staged(ordered, "kd")
        cuts = _cuts(ordered, {n: (r["size"], leaves.get(n, 1)) for n, r in nodes.items()})
        right = F.col("before") + F.col("size") / 2 > _by_node({n: F.lit(float(c)) for n, c in cuts.items()})
        rows = ordered.withColumn("node", 2 * F.col("node") + right.cast("int")).drop("axis", "before")
        leaves = {
            2 * n + side: (count + 1 - side) // 2 if count > 1 else 1 - side
            for n, count in leaves.items() for side in (0, 1)
        }
    numbers = {n: k for k, n in enumerate(sorted(n for n, count in leaves.items() if count))}
    shard = _by_node({n: F.lit(k) for n, k in numbers.items()}) if shards > 1 else F.lit(0)
    return rows.withColumn("shard", shard.cast("int")).select(*columns, "shard")


def _cuts(ordered: DataFrame, nodes: dict[int, tuple[int, int]]) -> dict[int, float]:
    """Where each node is cut, as bytes before the cut. A node of one leaf is cut behind its last row."""
    wanted = {n: size * ((count + 1) // 2) / count if count > 1 else size + 1.0 for n, (size, count) in nodes.items()}
    end = F.col("before") + F.col("size")
    aim = _by_node({n: F.lit(float(w)) for n, w in wanted.items()})
    split = ordered.where((F.col("before") < aim) & (end > aim)).select("node", "copy_key").collect()
    if not split:
        return wanted
    groups = reduce(Column.__or__, [(F.col("node") == r["node"]) & (F.col("copy_key") == r["copy_key"]) for r in split])
    for r in ordered.where(groups).groupBy("node").agg(
        F.min("before").alias("low"), F.max(end).alias("high"), F.max("size").alias("copy")
    ).collect():
        size, count = nodes[r["node"]]
        edge = min((r["low"], r["high"]), key=lambda e: abs(e - wanted[r["node"]]))
        if abs(edge - wanted[r["node"]]) <= max(COPY_TOLERANCE * size / count, r["copy"]):
            wanted[r["node"]] = edge
    return wanted


def document_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Every document with its shard and its place in it.

    Returns doc_id, size (UTF-8 bytes and 1; a null text has none), text_crc32,
    law (``bytes``: shards have nearly equal sizes), shard, slot (gapless from 0
    in doc_id order) and grown_shard (null: shards are cut anew when their number changes).
    Nulls sort first; repeated rows each get a slot of their own.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("copy_key"), text_axis("lang").alias("lang"), text_axis("source").alias("source"),
    )
    rows = staged(rows, "kd")
    shared = rows.groupBy("copy_key").agg(F.min("lang").alias("lang"), F.min("source").alias("source"))
    points = rows.drop("lang", "source").join(shared, "copy_key").withColumn("log_size", F.log("size"))
    placed = kd_leaves(points, ["lang", "source", "log_size"], shards)
    slots = with_total_before(
        placed.select("doc_id", "size", "text_crc32", "copy_key", "shard"),
        ["shard"], ["doc_id", "copy_key"], F.lit(1), "slot",
    )
    return slots.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
