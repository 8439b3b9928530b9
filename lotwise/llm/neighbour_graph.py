"""Approximate nearest neighbours by cosine over a neighbour graph.

A few trees of random cuts put near vectors into blocks, in which all are
compared for the first edges. Then the neighbours of each node meet and keep the
nearest of each other, round after round, until few edges are new (NN-descent).
A query walks the graph greedily towards its nearest vectors. For some queries
the result is compared with that of a full comparison. Until enough of it is
found, trees are added, nodes keep more edges, the graph descends again and the
search gets wider. Equal vectors are one node, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.storage import stored

#: Vectors compared with each other for the first edges, at most, and the edges that each gets there.
BLOCK_ROWS, BLOCK_EDGES = 2048, 12

#: Vectors per block, and in all at most, from which the cuts of the trees are taken.
CUT_ROWS, MAX_CUT_ROWS = 64, 100_000

#: What the first graph and search begin with: trees, edges that a node keeps, steps and width of the search.
TREES, DEGREE, SEARCH_STEPS, SEARCH_WIDTH = 8, 40, 3, 96

#: The descent ends when at most this share of the edges is new after a round, or after so many rounds.
SETTLED_SHARE, MAX_ROUNDS = 0.1, 6

#: Nodes whose neighbours are read together in a round, about.
CELL_ROWS = 4096

#: Found nodes of each query whose exact cosines are computed, at least.
SCORED_NODES = 32

#: Queries that are also compared with all vectors, and the share of their nearest that the search must find.
#: It lies above 0.9 so that chance in their choice doesn't take all queries below that.
PROBES, MIN_RECALL = 500, 0.92


def _singles(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float32).reshape(len(vectors), -1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return _singles(vectors).astype(np.float64)


def _similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Negative squared distances of all pairs; unlike cosines they stay apart for nearly equal directions."""
    return 2 * (a @ b.T) - (a * a).sum(axis=1)[:, None] - (b * b).sum(axis=1)


def nearest_first(edges: DataFrame, group: str, other: str, n: int) -> DataFrame:
    """The ``n`` most similar ``other`` of each ``group``; rows beyond it go before the shuffle."""
    order = Window.partitionBy(group).orderBy(F.desc("similarity"), other)
    return edges.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= n).drop("place")


def to_nodes(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, node, vector`` of rows that have a direction; ``node`` is the smallest id with the same vector."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).filter(
        finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    nodes = rows.groupBy("vector").agg(F.min("vec_id").alias("node"))
    return rows.join(nodes, "vector").select("vec_id", "node", "vector")


def _directions(nodes: DataFrame) -> DataFrame:
    """``node, unit``: vectors of length one in single precision."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"])
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                units = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
                yield pd.DataFrame({"node": batch["node"], "unit": [u.tobytes() for u in units]})

    return nodes.filter("vec_id = node").dropDuplicates(["node"]).select("node", "vector").mapInPandas(run, "node long, unit binary")


def _cut(vectors: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, float]:
    """A direction between two of the vectors, and the place on it that halves them."""
    one, other = random.choice(len(vectors), 2, replace=False)
    plane = vectors[one] - vectors[other]
    return plane, float(np.median(vectors @ plane))


def _plant(sample: np.ndarray, depth: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Planes and cuts of a binary tree; the children of ``i`` are ``2 * i + 1`` and ``2 * i + 2``."""
    random = np.random.default_rng(seed)
    planes, cuts = np.zeros((2**depth - 1, sample.shape[1])), np.zeros(2**depth - 1)
    own = {0: sample}
    for i in range(len(cuts)):
        here = own.pop(i)
        if len(here) > 1:
            planes[i], cuts[i] = _cut(here, random)
        right = here @ planes[i] > cuts[i]
        own[2 * i + 1], own[2 * i + 2] = here[~right], here[right]
    return planes, cuts


def _blocks(vectors: np.ndarray, random: np.random.Generator) -> Iterator[np.ndarray]:
    """Places of the vectors, halved until no part has more than ``BLOCK_ROWS``."""
    parts = [np.arange(len(vectors))]
    while parts:
        part = parts.pop()
        if len(part) <= BLOCK_ROWS:
            yield part
        else:
            plane, _ = _cut(vectors[part], random)
            order = part[np.argsort(vectors[part] @ plane)]
            parts += [order[:len(order) // 2], order[len(order) // 2:]]


def _leaves(units: DataFrame, n_nodes: int, seeds: range, leaf_rows: int) -> DataFrame:
    """``node, unit, tree, leaf``: the place of each node in one tree for each seed."""
    leaves = min(n_nodes / leaf_rows, MAX_CUT_ROWS / CUT_ROWS)
    depth = int(np.ceil(np.log2(max(1, leaves))))
    if not depth:
        # Without a cut all vectors are one block, the same for each seed.
        return units.withColumns({"tree": F.lit(0).cast("long"), "leaf": F.lit(0).cast("long")})
    sample = _matrix(units.filter(F.pmod(F.xxhash64("node"), F.lit(n_nodes)) < CUT_ROWS * 2**depth).select("unit").toPandas()["unit"])
    shared = units.sparkSession.sparkContext.broadcast([_plant(sample, depth, seed) for seed in seeds])

    def leaf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch["unit"])
                for seed, (planes, cuts) in zip(seeds, shared.value):
                    at = np.zeros(len(vectors), np.int64)
                    for _ in range(depth):
                        at = 2 * at + 1 + (np.einsum("ij,ij->i", vectors, planes[at]) > cuts[at])
                    yield batch.assign(tree=seed, leaf=at)

    return units.mapInPandas(leaf, "node long, unit binary, tree long, leaf long")


def _first_edges(units: DataFrame, n_nodes: int, seeds: range, n_edges: int) -> DataFrame:
    """Edges within the blocks of one tree for each seed."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, nodes = _matrix(rows["unit"]), rows["node"].to_numpy()
        found = [(nodes[:0], nodes[:0], np.zeros(0))]
        for block in _blocks(vectors, np.random.default_rng(int(rows["tree"].iloc[0]))):
            n = min(n_edges, len(block) - 1)
            for start in range(0, len(block) if n else 0, 512):
                part = block[start:start + 512]
                near = _similarity(vectors[part], vectors[block])
                near[np.arange(len(part)), start + np.arange(len(part))] = -np.inf
                best = np.argpartition(near, -n, axis=1)[:, -n:]
                found.append((np.repeat(nodes[part], n), nodes[block[best]].ravel(), np.take_along_axis(near, best, 1).ravel()))
        a, b, similarity = map(np.concatenate, zip(*found))
        return pd.DataFrame({"a": a, "b": b, "similarity": similarity})

    return _leaves(units, n_nodes, seeds, BLOCK_ROWS).groupBy("tree", "leaf").applyInPandas(compare, "a long, b long, similarity float")


def _best(edges: DataFrame, degree: int) -> DataFrame:
    """The ``degree`` most similar edges of each node; an edge is ``met`` if it was there in a round before."""
    # One shuffle serves both steps.
    return nearest_first(edges.repartition("a").groupBy("a", "b").agg(F.max("similarity").alias("similarity"), F.bool_or("met").alias("met")), "a", "b", degree)


def _reverse(graph: DataFrame, degree: int) -> DataFrame:
    """Edges against their direction, at most ``degree`` for each node."""
    return nearest_first(graph, "b", "a", degree).select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity", "met")


def _cells(units: DataFrame, n_nodes: int) -> DataFrame:
    """``a, cell``: nodes in groups of bounded size, mostly near each other, whose neighbours are read together."""
    parts = int(np.ceil(n_nodes * CUT_ROWS / MAX_CUT_ROWS / CELL_ROWS)) or 1
    part = F.pmod(F.xxhash64("node"), F.lit(parts))
    return _leaves(units, n_nodes, range(1), CELL_ROWS).select(F.col("node").alias("a"), (F.col("leaf") * parts + part).alias("cell"))


def _descend(graph: DataFrame, units: DataFrame, cells: DataFrame, degree: int) -> DataFrame:
    """``graph`` after one round in which the neighbours of each node met, unless both were neighbours in a round before."""

    def meet(centers: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("node")
        nodes, least = known["node"].to_numpy(), known["least"].to_numpy()
        vectors = _singles(known["unit"]) if len(known) else None
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for others, met in zip(centers["others"], centers["met"]):
            at = np.searchsorted(nodes, others)
            new, old = at[~met.astype(bool)], at[met.astype(bool)]
            if len(new):
                at = np.concatenate([new, old])
                near = _similarity(vectors[new].astype(np.float64), vectors[at].astype(np.float64))
                np.fill_diagonal(near, -np.inf)
                i, j = np.nonzero(near > least[new, None])
                found.append((new[i], at[j], near[i, j]))
                i, j = np.nonzero(near[:, len(new):] > least[old])
                found.append((old[j], new[i], near[i, len(new) + j]))
        a, b, similarity = map(np.concatenate, zip(*found))
        _, first = np.unique(a * len(nodes) + b, return_index=True)
        first = first[np.lexsort((-similarity[first], a[first]))]
        a, b, similarity = a[first], b[first], similarity[first]
        best = np.arange(len(a)) - np.searchsorted(a, a) < degree
        return pd.DataFrame({"a": nodes[a[best]], "b": nodes[b[best]], "similarity": similarity[best]})

    sides = graph.unionByName(_reverse(graph, degree)).groupBy("a", "b").agg(F.bool_and("met").alias("met"))
    lists = sides.groupBy("a").agg(F.collect_list(F.struct("b", "met")).alias("sides"))
    centers = stored(lists.join(cells, "a").select("cell", F.col("sides.b").alias("others"), F.col("sides.met").alias("met")), "centers")
    # A node with room for more edges takes any.
    least = graph.groupBy(F.col("a").alias("node")).agg(
        F.when(F.count("*") >= degree, F.min("similarity")).otherwise(F.lit(float("-inf"))).alias("least"))
    known = centers.select(F.col("cell").alias("cell_of"), F.explode("others").alias("node")).distinct().join(units.join(least, "node"), "node")
    edges = centers.groupBy("cell").cogroup(known.groupBy("cell_of")).applyInPandas(meet, "a long, b long, similarity float")
    return stored(_best(graph.withColumn("met", F.lit(True)).unionByName(edges.withColumn("met", F.lit(False))), degree), "graph")


def _settle(graph: DataFrame, units: DataFrame, cells: DataFrame, degree: int) -> DataFrame:
    """``graph`` after as many rounds as bring more than a few new edges."""
    for _ in range(MAX_ROUNDS):
        graph = _descend(graph, units, cells, degree)
        n_edges, n_new = graph.agg(F.count("*"), F.count_if(~F.col("met"))).first()
        if n_new <= SETTLED_SHARE * n_edges:
            break
    return graph


def _links(graph: DataFrame, degree: int) -> DataFrame:
    """``a, b``: edges in both directions, at most ``degree`` of them against their own."""
    return stored(graph.select("a", "b").unionByName(_reverse(graph, degree).select("a", "b")).distinct(), "links")


def search(links: DataFrame, units: DataFrame, starts: DataFrame, steps: int, width: int) -> DataFrame:
    """``start, node, similarity``: what a greedy walk from each ``start`` finds near it."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                apart = _matrix(batch["unit"]) - _matrix(batch["goal"])
                yield batch[["start", "node"]].assign(similarity=-np.einsum("ij,ij->i", apart, apart), walked=False)

    goals = starts.join(units.select(F.col("node").alias("start"), F.col("unit").alias("goal")), "start")
    pool = goals.select("start", F.col("start").alias("node"), F.lit(0.0).cast("float").alias("similarity"), F.lit(False).alias("walked"))
    for _ in range(steps):
        onward = pool.filter("not walked").join(links, F.col("node") == F.col("a")).select("start", F.col("b").alias("node")).distinct()
        # The pool grows with the number of starts, so it is never broadcast, however small its files are.
        fresh = onward.join(pool.hint("merge"), ["start", "node"], "left_anti").join(units, "node").join(goals, "start")
        reached = fresh.mapInPandas(compare, "start long, node long, similarity float, walked boolean")
        pool = stored(nearest_first(pool.withColumn("walked", F.lit(True)).unionByName(reached), "start", "node", width), "pool")
    return pool.select("start", "node", "similarity")


def farthest_wanted(units: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """``start, wanted, least``: how many nearest nodes each probe has, up to ``k``, and the similarity of the last, by full comparison."""
    own = probes.join(units, F.col("start") == F.col("node")).select("start", "unit").toPandas()
    shared = units.sparkSession.sparkContext.broadcast((own["start"].to_numpy(), list(own["unit"])))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts, goals = shared.value
        for batch in batches:
            if len(batch) and len(starts):
                near = _similarity(_matrix(goals), _matrix(batch["unit"]))
                near[starts[:, None] == batch["node"].to_numpy()] = -np.inf
                n = min(k, len(batch))
                best = np.argpartition(near, -n, axis=1)[:, -n:]
                out = pd.DataFrame({"start": np.repeat(starts, n), "node": batch["node"].to_numpy()[best].ravel(), "similarity": np.take_along_axis(near, best, 1).ravel()})
                yield out[np.isfinite(out["similarity"])]

    nearest = nearest_first(units.mapInPandas(run, "start long, node long, similarity float"), "start", "node", k)
    return nearest.groupBy("start").agg(F.count("*").alias("wanted"), F.min("similarity").alias("least"))


def recall(found: DataFrame, wanted: DataFrame) -> float:
    """Share of the nearest nodes in ``wanted`` that ``found`` has."""
    # Rounding may differ between the two comparisons.
    hits = found.filter("node != start").join(wanted, "start").filter("similarity >= least * 1.00001 - 1e-13").groupBy("start").agg(F.count("*").alias("hits"))
    total = wanted.join(hits, "start", "left").agg(F.sum(F.least("wanted", F.coalesce("hits", F.lit(0)))), F.sum("wanted")).first()
    return total[0] / total[1] if total[1] else 1.0


def find_near(units: DataFrame, starts: DataFrame, k: int) -> DataFrame:
    """``start, node, similarity``: near nodes of each start, by a graph and search that grow until they find enough."""
    n_nodes, n_starts = units.count(), starts.count()
    probes = stored(starts.filter(F.pmod(F.xxhash64("start", F.lit(1)), F.lit(max(1, n_starts))) < PROBES), "probes")
    wanted = stored(farthest_wanted(units, probes, k), "wanted")
    trees, degree, steps, width = TREES, max(DEGREE, 2 * k), SEARCH_STEPS, max(SEARCH_WIDTH, 2 * k)
    cells = stored(_cells(units, n_nodes), "cells")
    first = lambda seeds: _first_edges(units, n_nodes, seeds, max(BLOCK_EDGES, k)).withColumn("met", F.lit(False))
    graph = _settle(stored(_best(first(range(trees)), degree), "graph"), units, cells, degree)
    while True:
        links = _links(graph, degree)
        found = search(links, units, probes, steps, width)
        if recall(found, wanted) >= MIN_RECALL:
            return found if n_starts <= PROBES else search(links, units, starts, steps, width)
        degree, steps, width = degree + DEGREE // 2, steps + 1, 2 * width
        graph = stored(_best(graph.unionByName(first(range(trees, 2 * trees))), degree), "graph")
        graph, trees = _settle(graph, units, cells, degree), 2 * trees


def cosine(a: str, b: str) -> F.Column:
    """Cosine of two arrays in double precision; scaling first keeps extreme values in range."""
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda x, y: x + y)
    scaled = lambda v: F.transform(v, lambda x: x / F.array_max(F.transform(v, F.abs)))
    x, y = scaled(F.col(a)), scaled(F.col(b))
    square = lambda v: total(F.transform(v, lambda e: e * e))
    return total(F.zip_with(x, y, lambda p, q: p * q)) / (F.sqrt(square(x)) * F.sqrt(square(y)))


def nearest_neighbours(table: DataFrame, every: int = 50, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each id divisible by ``every``.

    Nearest first, ties by smaller id; the query's own row isn't a candidate.
    Rows with a null id, and vectors that are null, zero or have a component
    that is null or not finite, take no part. All vectors have the same length.
    """
    rows = stored(to_nodes(table, id_col, vector_col), "vectors")
    units = stored(_directions(rows), "units")
    queries = rows.filter(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    nodes = find_near(units, queries.select(F.col("node").alias("start")).distinct(), k)
    nodes = nearest_first(nodes, "start", "node", max(SCORED_NODES, 2 * k))
    # Of equal vectors only the smallest ids can be among the nearest.
    by_id = Window.partitionBy("node").orderBy("vec_id")
    members = rows.withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= k + 1).select("node", "vec_id", "vector")
    own = queries.select(F.col("vec_id").alias("query_id"), F.col("node").alias("start"), F.col("vector").alias("goal"))
    pairs = nodes.join(members, "node").join(own, "start").filter("vec_id != query_id")
    scored = pairs.select("query_id", "vec_id", cosine("goal", "vector").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
