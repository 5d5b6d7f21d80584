"""Near-duplicate vectors found in a forest of random-projection trees.

A tree splits the vectors along random directions at the median, again and
again, until few are left in a leaf; vectors near a split go to both sides, so
close ones rarely part.  The upper splits of each tree are fitted on a bounded
sample; leaves that are still too large are split on, level by level, by medians
over all their vectors.  The vectors of a leaf are compared exactly.

A leaf returns one row per vector, not one per pair: how many links it has, and
the smallest vector it hangs together with.  Vectors know the leaves they are in,
so a link is counted only in the first leaf that holds both ends.  Equal vectors
are compared once and counted with their number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricfold.llm.components import connected_components
from metricfold.llm.tables import staged
from metricfold.llm.vectors import matrix, usable

_FITTED = 9  # levels that are fitted on the sample, which leaves some forty of its vectors in a part
_ROWS = 512  # rows of a leaf that are compared at a time
_CLASS = ["node", "label", "key", "copies", "vector"]
_CLASS_TYPES = "node long, label long, key long, copies long, vector array<double>"


def split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """A random direction and the median of the points along it."""
    direction = rng.normal(size=points.shape[1])
    direction /= np.linalg.norm(direction)
    return direction, float(np.median(points @ direction))


def spill_width(least: float, width: int) -> float:
    """How far from a split vectors go to both sides: two similar ones then part only
    if they differ along the direction by over three standard deviations."""
    return 1.5 * np.sqrt(2 * (1 - least) / width)


def fit_trees(sample: np.ndarray, trees: int, depth: int, spill: float, seed: int = 3) -> list[list[tuple[np.ndarray, float]]]:
    """For each tree, the splits of its upper levels, root first."""
    forest = []
    for tree in range(trees):
        rng, nodes, parts = np.random.default_rng((seed, tree)), [], [sample]
        for _ in range(2 ** depth - 1):
            points = parts.pop(0)
            direction, middle = split(points if len(points) else sample, rng)
            nodes.append((direction, middle))
            along = points @ direction - middle
            parts += [points[along <= spill], points[along >= -spill]]
        forest.append(nodes)
    return forest


def leaves(points: np.ndarray, nodes: list[tuple[np.ndarray, float]], spill: float) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves of the upper levels with the points that reach them."""
    parts = {0: np.arange(len(points))}
    for k, (direction, middle) in enumerate(nodes):
        own = parts.pop(k)
        along = points[own] @ direction - middle
        parts[2 * k + 1], parts[2 * k + 2] = own[along <= spill], own[along >= -spill]
    yield from parts.items()


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def place_vectors(vectors: DataFrame, forest: list, spill: float) -> DataFrame:
    """Every vector once for each leaf of the fitted levels that it reaches, with ``tree`` and ``leaf``."""
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _unit(matrix(batch.column("vector"), np.float64))
            for tree, nodes in enumerate(forest):
                for leaf, at in leaves(points, nodes, spill):
                    rows = batch.take(pa.array(at))
                    where = [pa.array(np.full(len(at), n), pa.int64()) for n in (tree, leaf)]
                    yield pa.record_batch([*rows.columns, *where], [*_CLASS, "tree", "leaf"])

    return vectors.select(_CLASS).mapInArrow(place, f"{_CLASS_TYPES}, tree long, leaf long")


def split_further(placed: DataFrame, width: int, trees: int, leaf_size: int, spill: float, seed: int = 5) -> DataFrame:
    """``placed`` with leaves of over ``leaf_size`` vectors of a label split until none can be split.

    A level has one direction in each tree, and each leaf its own median.  A leaf
    stays whole if a tenth of it or less would be spared on either side.
    """
    leaf, level = ["tree", "leaf", "label"], 0
    while not placed.groupBy(leaf).count().filter(F.col("count") > leaf_size).isEmpty():
        directions = _unit(np.random.default_rng((seed, level)).normal(size=(trees, width)))

        def project(batches: Iterable[pa.RecordBatch], directions: np.ndarray = directions) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _unit(matrix(batch.column("vector"), np.float64))
                along = np.einsum("ij,ij->i", points, directions[batch.column("tree").to_numpy()])
                yield batch.append_column("along", pa.array(along))

        along = placed.mapInArrow(project, f"{_CLASS_TYPES}, tree long, leaf long, along double")
        middles = (along.groupBy(leaf).agg(F.count("*").alias("n"), F.percentile_approx("along", [0.1, 0.5, 0.9], 1000).alias("q"))
                   .filter((F.col("n") > leaf_size) & (F.col("q")[0] < F.col("q")[1] - spill) & (F.col("q")[2] > F.col("q")[1] + spill))
                   .select(*leaf, F.col("q")[1].alias("middle")))
        middles = staged(middles, "splits")
        if middles.isEmpty():
            break
        sides = F.array(F.when(F.col("middle").isNull(), F.col("leaf")),
                        F.when(F.col("along") <= F.col("middle") + spill, 2 * F.col("leaf") + 1),
                        F.when(F.col("along") >= F.col("middle") - spill, 2 * F.col("leaf") + 2))
        placed = staged(along.join(middles, leaf, "left")
                        .select(*_CLASS, "tree", F.explode(F.array_compact(sides)).alias("leaf")), "leaves")
        level += 1
    return placed


def near_matrix(points: np.ndarray, least: float) -> np.ndarray:
    """Which of the unit vectors have a cosine of ``least`` or more with which others."""
    near = np.zeros((len(points), len(points)), bool)
    for start in range(0, len(points), _ROWS):
        cosine = points[start:start + _ROWS] @ points.T
        a, b = np.nonzero(np.abs(cosine - least) < 1e-9)  # summed in one order, so that both directions agree
        cosine[a, b] = np.einsum("ij,ij->i", points[start + a], points[b])
        near[start:start + _ROWS] = cosine >= least
    np.fill_diagonal(near, False)
    return near


def smallest_reached(near: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest node it hangs together with."""
    smallest, left = nodes.copy(), near.any(axis=1)
    for start in np.flatnonzero(left):
        if left[start]:
            reached = np.zeros(len(nodes), bool)
            reached[start], edge = True, np.array([start])
            while len(edge):
                edge = np.flatnonzero(near[edge].any(axis=0) & ~reached)
                reached[edge] = True
            smallest[reached] = nodes[reached].min()
            left &= ~reached
    return smallest


def forget_earlier(near: np.ndarray, seen: pa.ListArray) -> None:
    """Unset the links whose two ends also share an earlier leaf; ``seen`` has each row's earlier leaves."""
    rows = np.repeat(np.arange(len(seen)), seen.value_lengths().to_numpy())
    places, ids, counts = np.unique(seen.flatten().to_numpy(), return_inverse=True, return_counts=True)
    for first in range(0, len(places), 4096):
        own = (ids >= first) & (ids < first + 4096) & (counts[ids] > 1)
        member = np.zeros((len(seen), min(4096, len(places) - first)), np.float32)
        member[rows[own], ids[own] - first] = 1
        for start in range(0, len(seen), _ROWS):
            near[start:start + _ROWS] &= member[start:start + _ROWS] @ member.T == 0


def count_links(placed: DataFrame, least: float, leaf_size: int) -> DataFrame:
    """(node, label, key, others, root) of the vectors that have links in a leaf.

    ``others`` counts the vectors linked here and in no earlier leaf.  A leaf that
    couldn't be split is dealt into chunks, and every two of them meet in a task.
    """
    placed = placed.withColumn("place", F.shiftleft("tree", 56) + F.col("leaf"))
    earlier = Window.partitionBy("node", "label", "key").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    dense = placed.groupBy("label", "place").count().filter(F.col("count") > leaf_size)
    dense = dense.select("label", "place", F.ceil(2 * F.col("count") / leaf_size).alias("chunks"))
    chunks = F.coalesce("chunks", F.lit(1))
    rows = (placed.withColumn("seen", F.collect_list("place").over(earlier)).join(dense, ["label", "place"], "left")
            .withColumn("chunk", F.pmod(F.xxhash64("node", "key"), chunks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
            .select(*_CLASS, "place", "seen", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        near = near_matrix(_unit(matrix(table["vector"], np.float64)), least)
        if table["low"][0] != table["high"][0]:  # links inside a chunk are found where it meets itself
            chunk = table["chunk"].to_numpy()
            near &= chunk[:, None] != chunk
        linked = np.flatnonzero(near.any(axis=1))
        near, table = near[np.ix_(linked, linked)], table.take(pa.array(linked)).combine_chunks()
        roots = smallest_reached(near, table["node"].to_numpy())
        if len(linked):
            forget_earlier(near, table["seen"].chunk(0))
        copies = table["copies"].to_numpy().astype(float)
        others = [near[k:k + _ROWS].astype(float) @ copies for k in range(0, len(linked), _ROWS)]
        others = np.concatenate([np.zeros(0), *others]).astype(np.int64)
        return table.select(["node", "label", "key"]).append_column("others", pa.array(others)).append_column("root", pa.array(roots))

    return rows.groupBy("label", "place", "low", "high").applyInArrow(compare, "node long, label long, key long, others long, root long")


def linked_classes(classes: DataFrame, least: float, trees: int = 4, sample: int = 20_000, leaf_size: int = 2048) -> DataFrame:
    """Links of the distinct vectors (node, label, key, copies, vector), leaf by leaf, as from :func:`count_links`.

    At most ``sample`` vectors fit the upper splits.  If no label has more vectors
    than a leaf holds, one tree without splits compares them all.
    """
    found = None
    per_label = classes.groupBy(F.size("vector").alias("width"), "label").count()
    for width, most in per_label.groupBy("width").agg(F.max("count")).collect():  # one row for each vector length
        own = classes.filter(F.size("vector") == width)
        spill = spill_width(least, width)
        depth = int(min(np.ceil(np.log2(max(1, most / leaf_size))), _FITTED))
        grown = trees if depth else 1
        chosen = own.orderBy(F.xxhash64("node")).limit(sample).select("vector").toArrow()
        forest = fit_trees(_unit(matrix(chosen["vector"], np.float64)), grown, depth, spill)
        placed = staged(place_vectors(own, forest, spill), "leaves")
        links = count_links(split_further(placed, width, grown, leaf_size, spill), least, leaf_size)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return classes.select("node", "label", "key", F.col("copies").alias("others"), F.col("node").alias("root")).limit(0)
    return found


def link_vectors(vectors: DataFrame, least: float = 0.98, **forest) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label link when their cosine is ``least`` or more.  Rows with a
    null label, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing; so do rows without an id.
    """
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    takes_part = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    classes = rows.filter(takes_part).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = staged(classes.withColumn("key", F.xxhash64("vector")), "vector-classes")
    links = staged(linked_classes(classes, least, **forest), "vector-links")
    counts = links.groupBy("node", "label", "key").agg(F.sum("others").alias("others"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (classes.join(counts, ["node", "label", "key"], "left").join(components, "node", "left")
             .select(F.col("label").alias("_label"), F.col("vector").alias("_vector"),
                     (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    same = takes_part & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(found, same, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))
