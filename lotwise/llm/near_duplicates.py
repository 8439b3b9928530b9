"""Groups of documents whose sets of word shingles are nearly equal.

The join is exact. Every set gets keys of which two linked sets share at least
one; sets connected by keys form a cluster, and a task finds the links within
a cluster. Equal sets count once, so copies cost nothing. A cluster larger than
a task should hold gets new keys, which seldom connect the same unlike sets
again; what stays large is compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.graph import connected_components
from lotwise.llm.shingles import WordHashes, link_sets, shingle_set, signatures, size_bands
from lotwise.llm.storage import stored, stored_alone

#: Shingles that one comparing task holds of each side.
BLOCK_SHINGLES = 2_000_000

#: Documents whose join keys a task compares at once.
MEETING_ROWS = 1_000


def _key(own: np.ndarray) -> int:
    import xxhash

    return int(np.uint64(xxhash.xxh3_64_intdigest(own.tobytes())).astype(np.int64))


def _meet(join_keys: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each set, the keys that no set before it has, and the positions of sets that had the others first."""
    owner = np.repeat(np.arange(len(join_keys)), [len(keys) for keys in join_keys])
    values, first_at, which = np.unique(np.concatenate(join_keys), return_index=True, return_inverse=True)
    holder = owner[first_at]
    pairs = np.unique(np.stack([owner, holder[which]], axis=1)[owner != holder[which]], axis=0)
    order = np.argsort(holder, kind="stable")
    cuts = np.arange(1, len(join_keys))
    return (np.split(values[order], np.searchsorted(holder[order], cuts)),
            np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], cuts)))


def _sets_and_keys(texts: DataFrame, n: int, percent: int, seed: int = 0) -> DataFrame:
    """A row per document with the key and size of its set and, once for each set in a task, its join keys.

    Sets of different ``cluster`` share no join key.

    Sets of ``MEETING_ROWS`` documents that share a join key are linked at once (``met``), and only
    the first keeps the key, so a key that many sets have stays small.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen, bands, none = WordHashes(), set(), size_bands(1, percent), np.zeros(0, np.int64)
        for part in (batch.iloc[at:at + MEETING_ROWS] for batch in batches for at in range(0, len(batch), MEETING_ROWS)):
            rows, join_keys = [], []
            for doc_id, text, cluster in zip(part["doc_id"], part["text"], part["cluster"]):
                own = shingle_set(text, n, hashes)
                key, keys = _key(own), none
                if len(own) and (key, cluster) not in seen:
                    seen.add((key, cluster))
                    if len(own) >= bands[-2 if len(bands) > 1 else -1]:
                        bands = size_bands(len(own) * 100 // percent + 1, percent)
                    keys = signatures(own, percent, bands, seed).astype(np.int64) ^ cluster
                rows.append((doc_id, key, len(own)))
                join_keys.append(keys)
            out = pd.DataFrame(rows, columns=["doc_id", "set_key", "n_shingles"]).astype({"doc_id": "Int64"})
            out["join_keys"], met = _meet(join_keys)
            set_keys = out["set_key"].to_numpy()
            out["met"] = [set_keys[others] for others in met]
            yield out

    return texts.mapInPandas(run, "doc_id long, set_key long, n_shingles long, join_keys array<long>, met array<long>")


def _with_clusters(members: DataFrame, sets: DataFrame, block_shingles: int) -> DataFrame:
    """``members`` (by ``set_key``) that join keys connect with others, with their ``cluster`` and its number of blocks."""
    keys = sets.select("set_key", F.explode("join_keys").alias("join_key"))
    met = keys.select(F.col("set_key").alias("a"), F.min("set_key").over(Window.partitionBy("join_key")).alias("b"))
    clusters = connected_components(met.unionByName(sets.select(F.col("set_key").alias("a"), F.explode("met").alias("b"))))
    cluster_of = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    placed = members.join(cluster_of.select(F.col("node").alias("set_key"), F.col("root").alias("cluster")), "set_key")
    blocks = placed.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    return placed.join(blocks, "cluster")


def _links(texts: DataFrame, groups: list[str], n: int, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect the linked sets among the ``set_key, text`` rows of each group."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        sets = {}
        for key, text in zip(rows["set_key"], rows["text"]):
            if key not in sets and _key(own := shingle_set(text, n, hashes)) == key:
                sets[key] = own
        keys = np.array(list(sets), np.int64)
        first = link_sets(list(sets.values()), percent) if len(keys) else keys
        return pd.DataFrame({"a": keys, "b": keys[first]})

    return texts.groupBy(*groups).applyInPandas(run, "a long, b long").filter("a != b")


def _block_links(members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links within clusters of several blocks.

    Two rounds deal the members out at random and link what meets; this joins
    nearly all of a group of near copies. Then only members outside a cluster's
    largest group are compared with all others.
    """
    deal = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "set_key"), F.col("blocks"))
    found = [stored(_links(members.withColumn("block", deal(seed)), ["cluster", "block"], n, percent), "links") for seed in (1, 2)]
    edges = found[0].unionByName(found[1])
    roots = connected_components(edges)
    grouped = members.select("cluster", "set_key", "n_shingles", "blocks").join(
        roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    largest = grouped.groupBy("cluster", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("cluster").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    apart = grouped.join(largest, "cluster").filter("root != main")
    needed = apart.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("apart_blocks"))
    range_of = lambda column: F.explode(F.sequence(F.lit(0).cast("long"), F.col(column) - 1))
    # Each block of all members meets each block of the members that are apart.
    all_sides = members.join(needed, "cluster").withColumn("i", deal(1)).withColumn("j", range_of("apart_blocks"))
    apart_side = members.join(apart.select("set_key"), "set_key", "left_semi").join(needed, "cluster").withColumn(
        "j", F.pmod(F.xxhash64("set_key"), F.col("apart_blocks"))).withColumn("i", range_of("blocks"))
    return edges.unionByName(_links(all_sides.unionByName(apart_side), ["cluster", "i", "j"], n, percent))


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row.

    Two documents are linked when their sets of ``n``-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    id that links reach. A text without words is linked with nothing. Words end
    at ASCII white space, and only A-Z are lower-cased. Rows with a null id
    take part; they don't give their id to a component.
    """
    # Keys and texts take as much space as the documents, so they go as soon as the groups are known.
    return stored_alone(lambda: _find_groups(docs, n, percent, block_shingles, id_col, text_col), "near-duplicates")


def _find_groups(docs: DataFrame, n: int, percent: int, block_shingles: int, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sets = stored(_sets_and_keys(texts.withColumn("cluster", F.lit(0).cast("long")), n, percent), "shingle-sets")
    rows = sets.select("doc_id", "set_key", "n_shingles")
    members = rows.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    chosen = stored(_with_clusters(members, sets, block_shingles), "clusters")
    # The members grow with the corpus, so they are never broadcast, however few they seem.
    with_text = stored(chosen.hint("merge").join(texts.withColumnRenamed("doc_id", "own_id"), F.col("doc_id").eqNullSafe(F.col("own_id"))).drop("own_id"), "cluster-texts")
    small, large = with_text.filter("blocks = 1"), with_text.filter("blocks > 1")
    seed, before, n_large = 0, None, large.count()
    while n_large and n_large != before:
        seed, before = seed + 1, n_large
        again = stored(_sets_and_keys(large.select("doc_id", "text", "cluster"), n, percent, seed), "shingle-sets")
        parted = stored(_with_clusters(large.drop("cluster", "blocks"), again, block_shingles), "cluster-texts")
        small, large = small.unionByName(parted.filter("blocks = 1")), parted.filter("blocks > 1")
        n_large = large.count()
    edges = stored(_links(small, ["cluster"], n, percent), "links")
    if n_large:
        edges = edges.unionByName(_block_links(large, n, percent))
    roots = connected_components(edges).withColumnRenamed("node", "set_key")
    placed = rows.filter("n_shingles > 0").join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    names = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    empty = rows.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.join(names, "root").select("doc_id", "n_shingles", "component_id").unionByName(empty)
