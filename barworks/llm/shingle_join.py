"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join finds every such link between different sets, and labels each
document with its connected component:

1. Equal sets become one node.
2. Nodes that can be similar are gathered into clusters. Similar sets differ in a
   bounded number of shingles, so if both are dealt by hash into more groups than that,
   at least one group is equal in both. Nodes with an equal group share a cluster.
3. In each cluster, shingles are counted by hash group, and the counts are the points of an
   R-tree: its leaves hold neighbours by size, bounded by the largest count in each
   coordinate. The overlap of two sets is at most the sum of the smaller
   counts, so leaf pairs, then single pairs, under the needed overlap are passed over.
4. Surviving pairs are verified on the sets themselves, unless already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.llm.components import components
from barworks.llm.key_joins import join_keys
from barworks.ordering import staged, with_total_before
from barworks.llm.textblocks import TextBlock, mix, text_blocks

#: Coordinates of a count vector.
COORDINATES = 32
#: Shingles of a leaf, where a set counts as ``LEAST_SET`` at least: a leaf has at most 500 sets.
LEAF_SHINGLES, LEAST_SET = 150_000, 300
#: Distinct texts in the sample that tells common shingles, and how many of them must share one.
SAMPLE_TEXTS, COMMON_TEXTS = 3000, 4
#: Bits of signatures and of nodes that the search for clusters moves. Chance matches only make a cluster larger.
SIGNATURE_BITS, SHORT_NODE_BITS = 48, 40


def shingle_sets(block: TextBlock, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row, A to Z read as a to z.

    A text of fewer than ``size`` words has one shingle, all of its words. One without words has none.
    """
    hashes = block.word_hashes(lower=True)
    shingles, at = block.shingles(hashes, size)
    ends = np.searchsorted(at, block.first)
    for row, words in enumerate(block.word_counts.tolist()):
        if 0 < words < size:
            own = hashes[block.first[row] : block.first[row] + words]
            yield mix(own * np.arange(3, 3 + 2 * words, 2, dtype=np.uint64)).sum(keepdims=True) + np.uint64(words)
        else:
            yield np.unique(shingles[ends[row] : ends[row + 1]])


class GroupSignatures:
    """Hashes of the shingle groups by which similar sets meet.

    Sizes fall into bands so that similar sets lie in one band or in neighbours.
    A set signs for its own band and for the one below, each with more groups than two
    sets can differ in. Sets without shingles in many groups would meet all others of that kind there,
    so some groups are added: then an equal group with shingles is left, and the others need not be signed.

    ``common`` shingles, sorted, are left out of the groups. Sets that differ in few shingles differ in no more of
    the others, so no pair is lost, whatever the list has. It keeps texts apart that share only a well-known line.
    """

    def __init__(self, threshold: Fraction, common: np.ndarray, largest: int = 1 << 40):
        self.common, self.slots = common, np.zeros(1 << 20, bool)
        self.slots[(common & np.uint64(0xFFFFF)).astype(np.int64)] = True
        self.lows = [1]
        while self.lows[-1] < largest:
            self.lows.append(int(self.lows[-1] / threshold) + 1)
        apart = (1 - threshold) / (1 + threshold)
        highs = [low - 1 for low in self.lows[1:]]
        self.apart = [int((high + int(high / threshold)) * apart) for high in highs]
        self.groups = [a + 1 + self._spare(low, a + 1) for low, a in zip(self.lows, self.apart)]

    @staticmethod
    def _spare(size: int, groups: int) -> int:
        """Groups to add, so that a set of this size hardly ever has more groups without shingles than were added."""
        empty = groups * exp(-0.85 * size / groups)  # the added groups thin out the others
        return int(empty + 6 * sqrt(empty)) + 1

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return shingles
        band = int(np.searchsorted(self.lows, len(shingles), "right")) - 1
        maybe = np.flatnonzero(self.slots[(shingles & np.uint64(0xFFFFF)).astype(np.int64)])
        shingles = np.delete(shingles, maybe[np.isin(shingles[maybe], self.common)])
        return np.concatenate([self._sign(shingles, b) for b in (band, band - 1) if b >= 0])

    def _sign(self, shingles: np.ndarray, band: int) -> np.ndarray:
        apart = self.apart[band]
        if not apart:  # only equal sets are similar
            return shingles[:0]
        groups = self.groups[band]
        place = mix(np.arange(groups, dtype=np.uint64) + (np.uint64(band + 1) << np.uint64(40)))
        if not len(shingles):
            return place
        group = (shingles % np.uint64(groups)).astype(np.uint16 if groups < 1 << 16 else np.int64)
        order = np.argsort(group, kind="stable")
        ordered = group[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        sums = np.add.reduceat(mix(shingles[order]), starts)
        signed = mix(sums + place[ordered[starts]])
        if groups - len(starts) >= groups - apart:  # else one of the equal groups has shingles
            signed = np.concatenate([signed, np.delete(place, ordered[starts])])
        return signed


def common_shingles(documents: DataFrame, size: int) -> np.ndarray:
    """Shingles that several texts of a bounded sample share, sorted. They only steer the search for candidates."""
    keys = documents.where(F.length("text") > 0).select(F.xxhash64("text").alias("text_key")).distinct()
    sample = keys.orderBy(F.xxhash64("text_key")).limit(SAMPLE_TEXTS)
    texts = documents.select(F.xxhash64("text").alias("text_key"), "text").join(F.broadcast(sample), "text_key")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch):
                own = [s.view(np.int64) for s in shingle_sets(block, size)]
                rows = np.repeat(np.arange(len(own)), [len(s) for s in own])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(np.concatenate(own))], names=["text_key", "shingle"]
                )

    found = texts.mapInArrow(sets, "text_key long, shingle long").distinct().groupBy("shingle").count()
    common = found.where(F.col("count") >= COMMON_TEXTS).select("shingle").toArrow()["shingle"].to_numpy()
    return np.sort(common.view(np.uint64))


def _node(shingles: np.ndarray) -> int | None:
    """A hash of a whole set; none for an empty one."""
    return int(mix(shingles + mix(np.array([len(shingles)], np.uint64))).sum()) - (1 << 63) if len(shingles) else None


def set_nodes(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, row_key (a hash of doc_id and text), n_shingles, node (equal for equal sets, null for empty ones) and counts by hash group."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in text_blocks(batch):
                sets = list(shingle_sets(block, size))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_node, sets), pa.int64()),
                     pa.array(list(group_counts(sets)), pa.list_(pa.int32()))],
                    names=["doc_id", "row_key", "n_shingles", "node", "counts"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    return rows.mapInArrow(find, f"doc_id {id_type}, row_key long, n_shingles long, node long, counts array<int>")


def group_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles of each set fall into each of ``COORDINATES`` hash groups."""
    counts = [np.bincount((s >> np.uint64(40)) % np.uint64(COORDINATES), minlength=COORDINATES) for s in sets]
    return np.array(counts, np.int32).reshape(-1, COORDINATES)


def candidate_clusters(documents: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """node (its ``short_node``) and component: nodes that share a signature, directly or through others, share a cluster.

    A task signs equal sets once, so copies do not pile up behind a signature. Sets have hundreds of signatures, the bulk
    of what the join moves, so both numbers are cut to the bits that tell them apart.
    """
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, seen = GroupSignatures(threshold, common.value), set()
        for batch in batches:
            for _, block in text_blocks(batch):
                own = {_node(s): s for s in shingle_sets(block, size) if len(s)}
                new = {node: signatures(s) for node, s in own.items() if node not in seen}
                seen.update(new)
                if new:
                    nodes = np.repeat(np.fromiter(new, np.int64), [len(s) for s in new.values()])
                    flat = np.concatenate([*new.values()]).view(np.int64) & ((1 << SIGNATURE_BITS) - 1)
                    nodes &= (1 << SHORT_NODE_BITS) - 1
                    yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(nodes)], names=["signature", "node"])

    rows = documents.select("text").mapInArrow(sign, "signature long, node long")
    shared = Window.partitionBy("signature").orderBy("node")
    return components(rows.select("node", F.first("node").over(shared).alias("first")).where("node != first"))


def short_node() -> Column:
    """The part of a node by which candidate clusters know it."""
    return F.col("node").bitwiseAND(F.lit((1 << SHORT_NODE_BITS) - 1))


def cluster_nodes(found: DataFrame, clusters: DataFrame) -> DataFrame:
    """cluster, node, row_key (of one document with that set), n and counts of every node in a cluster."""
    nodes = found.where("node is not null").select(short_node().alias("short"), "node", "row_key", F.col("n_shingles").alias("n"), "counts")
    met = nodes.join(clusters.select(F.col("node").alias("short"), F.col("component").alias("cluster")), "short")
    return met.groupBy("cluster", "node").agg(F.min("row_key").alias("row_key"), F.any_value("n").alias("n"), F.any_value("counts").alias("counts"))


def leaf_pairs(leaves: DataFrame, threshold: Fraction) -> DataFrame:
    """cluster, leaf and other: the leaves of a cluster that may hold similar sets, each pair once, and each leaf with itself."""
    bounds = leaves.groupBy("cluster", "leaf").agg(
        F.min("n").alias("least"), F.max("n").alias("most"),
        F.array(*[F.max(F.col("counts")[k]) for k in range(COORDINATES)]).alias("box"),
    )
    others = bounds.toDF("cluster", "other", "other_least", "other_most", "other_box")
    overlap = F.aggregate(F.zip_with("box", "other_box", lambda a, b: F.least(a, b)), F.lit(0).cast("long"), lambda total, x: total + x)
    t = float(threshold)
    reach = (F.col("other_least") * t <= F.col("most") + 1e-6) & (F.col("least") * t <= F.col("other_most") + 1e-6)
    enough: Column = overlap + 1e-6 >= (F.col("least") + F.col("other_least")) * (t / (1 + t))
    pairs = bounds.join(others, "cluster").where((F.col("leaf") <= F.col("other")) & reach & enough)
    return pairs.select("cluster", "leaf", "other")


def link_sets(nodes: np.ndarray, sets: list[np.ndarray], counts: np.ndarray, other: np.ndarray, threshold: Fraction):
    """Links between the sets that connect all similar ones, as pairs of nodes.

    ``other`` flags the second leaf; without any flag, one leaf is joined with itself.
    """
    left = np.flatnonzero(~other)
    right = np.flatnonzero(other) if other.any() else left
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    group = np.arange(len(sets))
    up, down = threshold.numerator, threshold.denominator
    index = None
    for i in left.tolist():
        later = right if other.any() else right[right > i]
        later = later[group[later] != group[i]]
        if not len(later):
            continue
        bound = np.minimum(counts[later], counts[i]).sum(1)
        later = later[bound * (up + down) >= up * (sizes[later] + sizes[i])]
        if not len(later):
            continue
        if index is None:
            index = _postings([sets[k] for k in right.tolist()])
        shared = np.zeros(len(sets), np.int64)
        shared[right] = _overlaps(sets[i], index, len(right))
        for j in later[down * shared[later] >= up * (sizes[later] + sizes[i] - shared[later])].tolist():
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                yield int(nodes[i]), int(nodes[j])


def _postings(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    return values[order], owners[order]


def _overlaps(shingles: np.ndarray, index: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """How many of the shingles each indexed set has."""
    values, owners = index
    low, high = np.searchsorted(values, shingles), np.searchsorted(values, shingles, "right")
    counts = high - low
    ends = np.cumsum(counts)
    hits = np.repeat(low - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
    return np.bincount(owners[hits], minlength=n)


def similar_links(documents: DataFrame, nodes: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """a and b: links that connect all similar nodes of each cluster.

    Leaves are formed and paired on sizes and counts alone. Then each text moves once to each of its pairs of
    leaves, where its set is built anew: texts take less room than sets of hashes.
    """
    weight = F.greatest("n", F.lit(LEAST_SET))
    placed = with_total_before(nodes, ["cluster"], ["n", "node"], weight, "before")
    leaves = staged(placed.withColumn("leaf", F.floor(F.col("before") / LEAF_SHINGLES)).drop("before"), "leaves")
    pairs = staged(leaf_pairs(leaves, threshold), "leaves")
    keys = ["cluster", "leaf", "other"]
    columns = ["row_key", *keys, "second", "node"]
    first = leaves.join(pairs, ["cluster", "leaf"]).withColumn("second", F.lit(False))
    second = leaves.withColumnRenamed("leaf", "other").join(pairs.where("leaf != other"), ["cluster", "other"])
    wanted = staged(first.select(columns).union(second.withColumn("second", F.lit(True)).select(columns)), "leaves")
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
    rows = join_keys(texts, wanted, ["row_key"], entries=F.lit(2)).select(*keys, "second", "node", "text")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_runs(batches, keys):
            sets = [s for batch in group.to_batches() for _, block in text_blocks(batch) for s in shingle_sets(block, size)]
            found = list(link_sets(group["node"].to_numpy(), sets, group_counts(sets), group["second"].to_numpy(), threshold))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], names=["a", "b"])

    # repeated rows have equal keys, and one of them is enough
    once = rows.repartition(*keys).dropDuplicates([*keys, "second", "node"])
    return once.sortWithinPartitions(*keys).mapInArrow(links, "a long, b long")


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys, also across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = [batch.column(k).to_numpy() for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], 0)) + 1
        for low, high in zip([0, *changes.tolist()], [*changes.tolist(), batch.num_rows]):
            if high == low:
                continue
            key = tuple(c[low] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def similar_documents(documents: DataFrame, size: int = 3, threshold: Fraction = Fraction(9, 10)) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document.

    Documents without words have no shingles and link with nothing. Repeated rows stay
    repeated. A component whose doc_ids are all null has a null component_id.
    """
    found = staged(set_nodes(documents, size), "nodes")
    nodes = cluster_nodes(found, candidate_clusters(documents, size, threshold))
    linked = components(similar_links(documents, nodes, size, threshold))
    rows = found.select("doc_id", "n_shingles", "node").join(linked, "node", "left")
    rows = rows.withColumn("component", F.coalesce("component", "node"))
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def one_of_each_group(documents: DataFrame, size: int = 5, threshold: Fraction = Fraction(8, 10)) -> DataFrame:
    """The documents with the smallest doc_id of their component, columns as they were.

    Of rows with equal doc_ids, the one with the smallest hash of its text stays. Documents without a doc_id cannot be told apart and all stay.
    """
    labels = similar_documents(documents.select("doc_id", "text"), size, threshold).where("doc_id is not null")
    times = labels.groupBy(F.col("doc_id").alias("_id")).agg(F.count_if(F.col("doc_id") == F.col("component_id")).alias("_times"))
    # most documents stay, so the others are listed
    others = staged(times.where("_times != 1").select(F.xxhash64("_id").alias("_key"), "_id", "_times"), "kept")
    packed = documents.select(F.xxhash64("doc_id").alias("_key"), F.col("doc_id").alias("_id"), F.struct("*").alias("_row"))
    packed = join_keys(packed, others, ["_key", "_id"], "left")
    repeated = packed.where("_times > 1").groupBy("_id").agg(F.min_by("_row", F.xxhash64("_row.text")).alias("_row"))
    return packed.where("_times is null").select("_row.*").union(repeated.select("_row.*"))
