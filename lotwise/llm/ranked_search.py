"""The best documents for each query text, by the words they share.

Queries go through the documents in blocks. A first pass keeps how often each
document has each word of the queries. A second one searches these counts: for
every word, a task reads its documents from the highest contribution down. What
was read gives the least score a document can have, and the next contribution of
each list gives the most. Reading goes on until no open interval reaches the best
scores, so places, ties and scores are final.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import nsmallest
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.storage import stored

#: Every byte of a UTF-8 text as part of a term (A-Z as a-z, digits, all but ASCII) or as a space between terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Bytes of query texts that are searched for at a time.
BLOCK_BYTES = 16 * 2**20

#: Places of each list that are read first; every further step doubles what was read.
FIRST_READ = 64


def terms(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(TERM_BYTES).split()


@dataclass
class Query:
    """A query's terms by their number, with how often it has each."""

    item_id: int | None
    terms: np.ndarray
    repeats: np.ndarray


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms`` of each ``doc_id, text`` row, and which of the numbered terms it has how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1).to_pylist():
                own = terms(text)
                counts = Counter(map(numbers.get, own))
                counts.pop(None, None)
                lengths.append(len(own))
                found.append(list(counts))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                              pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "times"])

    return docs.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, times array<long>")


class ImpactLists:
    """For each term the documents of a batch that have it, highest contribution first."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> None:
        lengths = batch["n_terms"].to_numpy()
        found = batch["terms"]
        doc = np.repeat(np.arange(len(lengths)), np.diff(found.offsets.to_numpy()))
        term, times = found.flatten().to_numpy(), batch["times"].flatten().to_numpy()
        # Longer documents count less: 25% of the length norm is fixed, 75% follows the mean length.
        norm = 25 + 75 * lengths * n_docs // n_terms
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[doc]))
        order = np.lexsort((-impact, term))
        self.size = len(lengths)
        self.doc, self.impact = doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def best(self, query: Query, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best ``k`` and score ``least`` or more, with their final scores."""
        first, end = self.starts[query.terms], self.starts[query.terms + 1]
        low = np.zeros(self.size, np.int64)
        docs, lists = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth = 0
        while True:
            until = np.minimum(first + max(FIRST_READ, 2 * depth), end)
            length = np.maximum(until - first - depth, 0)
            own = np.repeat(np.arange(len(first)), length)
            at = np.arange(len(own)) - np.repeat(np.cumsum(length) - length, length) + first[own] + depth
            np.add.at(low, self.doc[at], self.impact[at] * query.repeats[own])
            docs, lists = np.concatenate([docs, self.doc[at]]), np.concatenate([lists, own])
            depth = max(FIRST_READ, 2 * depth)
            unread = until < end
            following = np.zeros(len(first), np.int64)
            following[unread] = self.impact[until[unread]] * query.repeats[unread]
            # A list adds nothing more to a document that it has shown.
            high = low + following.sum()
            np.subtract.at(high, docs, following[lists])
            if self.size > k:
                least = max(least, int(np.partition(low, self.size - k)[self.size - k]))
            reaching = np.flatnonzero(high >= least)
            if (low[reaching] == high[reaching]).all():
                return reaching, low[reaching]


def _search(counts: DataFrame, queries: list[Query], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of each task for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in queries]
        for batch in batches:
            lists = ImpactLists(batch, weights, n_docs, n_terms)
            ids = batch["doc_id"].to_pylist()
            for at, query in enumerate(queries):
                least = -best[at][-1][0] if len(best[at]) == k else 1
                found, scores = lists.best(query, k, least)
                new = [(-score, ids[doc] is None, ids[doc] or 0) for doc, score in zip(found.tolist(), scores.tolist())]
                best[at] = nsmallest(k, best[at] + new)
        rows = [(query.item_id, None if missing else doc_id, -score) for query, own in zip(queries, best) for score, missing, doc_id in own]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)], ["item_id", "doc_id", "score"])

    return counts.mapInArrow(run, "item_id long, doc_id long, score long")


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame | None:
    """Results for a block of queries; None if no document has a term."""
    numbers: dict[bytes, int] = {}
    queries = []
    for item_id, texts in items:
        counts = Counter(numbers.setdefault(term, len(numbers)) for text in texts for term in terms(text))
        queries.append(Query(item_id, np.array(list(counts), np.int64), np.array(list(counts.values()), np.int64)))
    counts = stored(term_counts(docs, numbers), "term-counts")
    n_docs, n_terms = counts.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    if not n_terms:
        return None
    holders = np.zeros(len(numbers), np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    return _search(counts, queries, weights, n_docs, n_terms, k)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each item.

    Equal scores rank by id, null last. A term that an item repeats counts as
    often. A null text has no terms. Items with one id, null included, are one
    item with the terms of all their different texts. Repeated documents rank
    each for themselves.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    wanted = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).filter("text IS NOT NULL")
    grouped = stored(wanted.groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts")), "search-items")
    size = grouped.agg(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda total, text: total + F.octet_length(text)))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    blocks = (grouped.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == i).collect() for i in range(n_blocks))
    found = [part for block in blocks if block and (part := _search_block(texts, block, k)) is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
