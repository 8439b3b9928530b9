"""Removal of passages that an earlier document already has, by a sparse suffix array.

A byte is removed when it lies in a string of ``length`` bytes that also starts
in a document with a smaller id. Only suffixes at anchors are sorted: positions
whose next bytes have the smallest hash for a stretch. Equal strings have equal
anchors, so none is missed. Suffixes whose first bytes occur in one document
only go early; the others are dealt out by range with sampled splitters, sorted
in their buckets and compared with their neighbours.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.shingles import scramble

#: Bytes of a suffix that are hashed to choose anchors; a power of two.
LEAD = 16

#: Low bits of a lead's hash that are left out when documents with equal leads are found; few unlike leads agree in the rest.
KEY_SHIFT = np.uint64(20)

#: Anchors that a task holds before it sends them on.
HELD_ANCHORS = 500_000

#: Suffixes that a task compares at once.
CHUNK_ROWS = 40_000

#: Position that stands for a whole text.
WHOLE = -1

_BASE = np.uint64(0x5851F42D4C957F2D)


def lead_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``LEAD`` bytes at each position that has so many."""
    hashes, width = scramble(data.astype(np.uint64) + np.uint64(1)), 1
    while width < LEAD:
        hashes = scramble(hashes[:-width]) + hashes[width:]
        width *= 2
    return scramble(hashes)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and lead hashes; every ``length`` bytes hold an anchor with its lead, chosen by their content alone."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, width = lead_hashes(data), length - LEAD + 1
    least = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    return chosen, hashes[chosen]


def _repeated_starts(rows: pd.DataFrame, length: int, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """For each row a bit mask of the string starts around its anchor that a smaller document has too.

    ``rows`` are sorted by lead and document. ``known`` has string hashes and
    smallest documents from rows before; it is returned with this chunk's for
    the lead of the last row. Of equal surroundings only the first is compared
    with others: all strings of those in later documents are repeated.
    """
    surroundings = pd.factorize(rows["context"])[0] * np.int64(length) + rows["left"].to_numpy()
    _, first, same = np.unique(surroundings, return_index=True, return_inverse=True)
    masks, whole, known = _compare_strings(rows.iloc[first], length, known, rows["lead"].iloc[-1])
    doc_ids = rows["doc_id"].to_numpy()
    return np.where(doc_ids > doc_ids[first][same], whole[same], masks[same]), known


def _compare_strings(rows: pd.DataFrame, length: int, known: tuple[np.ndarray, np.ndarray], last_lead: bytes) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Masks of repeated strings, masks of all strings, and what is known of ``last_lead``."""
    before = length - LEAD
    around = np.zeros((len(rows), before + length), np.uint8)
    for i, (context, left) in enumerate(zip(rows["context"], rows["left"])):
        around[i, before - left:before - left + len(context)] = np.frombuffer(context, np.uint8)
    right = rows["context"].str.len().to_numpy() - rows["left"].to_numpy()
    sums = np.zeros((around.shape[1] + 1, len(rows)), np.uint64)
    with np.errstate(over="ignore"):
        for j in range(around.shape[1]):
            sums[j + 1] = sums[j] * _BASE + scramble(around[:, j].astype(np.uint64) + np.uint64(1))
        power = np.uint64(pow(int(_BASE), length, 1 << 64))
        strings = scramble(sums[length:] - sums[:-length] * power)
    start = np.arange(before + 1)[:, None]
    inside = (start >= before - rows["left"].to_numpy()) & (start + length <= before + right)
    at, row = np.nonzero(inside)
    hashes = np.concatenate([known[0], strings[at, row]])
    docs = np.concatenate([known[1], rows["doc_id"].to_numpy()[row]])
    order = np.argsort(hashes)
    firsts = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0])) if len(order) else order
    least = np.minimum.reduceat(docs[order], firsts) if len(order) else docs
    smallest = np.empty_like(docs)
    smallest[order] = np.repeat(least, np.diff(np.append(firsts, len(order))))
    repeated = (smallest < docs)[len(known[0]):]
    masks, whole = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    np.bitwise_or.at(masks, row[repeated], np.int64(1) << at[repeated])
    np.bitwise_or.at(whole, row, np.int64(1) << at)
    last = (rows["lead"] == last_lead).to_numpy()
    keep = np.concatenate([np.full(len(known[0]), last.all()), last[row]])
    kept = np.logical_or.reduceat(keep[order], firsts) if len(order) else keep
    return masks, whole, (hashes[order][firsts][kept], least[kept])


def _compare_neighbours(suffixes: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_hash, position, mask`` of sorted suffixes with repeated strings around them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, held = (np.zeros(0, np.uint64), np.zeros(0, np.int64)), []

        def compare() -> pd.DataFrame:
            nonlocal known, held
            rows, held = pd.concat(held, ignore_index=True), []
            if len(known[0]) and rows["lead"].iloc[0] != last_lead:
                known = (known[0][:0], known[1][:0])
            rows["mask"], known = _repeated_starts(rows, length, known)
            return rows.loc[rows["mask"] != 0, ["doc_id", "text_hash", "position", "mask"]]

        last_lead = None
        for batch in batches:
            for at in range(0, len(batch), CHUNK_ROWS):
                held.append(batch.iloc[at:at + CHUNK_ROWS])
                if sum(map(len, held)) >= CHUNK_ROWS:
                    following = held[-1]["lead"].iloc[-1]
                    yield compare()
                    last_lead = following
        if held:
            yield compare()

    return suffixes.mapInPandas(run, "doc_id long, text_hash long, position int, mask long")


def _later_copies(texts: DataFrame) -> DataFrame:
    """``doc_id, text_hash`` of texts that a document with a smaller id has too."""
    hashed = texts.select("doc_id", "text_hash", F.xxhash64(F.lit(1), "text").alias("check"))
    firsts = hashed.groupBy("text_hash", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return hashed.join(firsts, ["text_hash", "check"]).filter("doc_id > first").select("doc_id", "text_hash").distinct()


def find_repeats(rows: DataFrame, copies: DataFrame, length: int, text_col: str) -> DataFrame:
    """``__id, __repeats`` (text hash, position, mask) of documents with repeated strings.

    ``rows`` have an ``__id`` and a ``__text_hash`` beside the text. A text in
    ``copies`` gets the position ``WHOLE`` and isn't searched.
    """

    def by_part(found: list[np.ndarray], ids: list[int]) -> pd.DataFrame:
        keys, ids = np.concatenate(found) >> KEY_SHIFT, np.repeat(np.array(ids, np.int64), [len(hashes) for hashes in found])
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], ids[order]
        once = np.flatnonzero(np.append(True, (np.diff(keys) != 0) | (np.diff(ids) != 0)))
        keys, ids = keys[once], ids[once]
        parts = (keys >> np.uint64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(parts)) + 1
        return pd.DataFrame({"part": parts[np.append(0, cuts)], "lead": np.split(keys.astype(np.uint32).view(np.int32), cuts), "id": np.split(ids, cuts)})

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, ids, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["__id"], batch[text_col]):
                hashes = find_anchors(np.frombuffer((text or "").encode(), np.uint8), length)[1]
                if len(hashes):
                    found.append(hashes)
                    ids.append(doc_id)
                    size += len(hashes)
                if size >= HELD_ANCHORS:
                    yield by_part(found, ids)
                    found, ids, size = [], [], 0
        if found:
            yield by_part(found, ids)

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text, shared in zip(batch["__id"], batch["__text_hash"], batch[text_col], batch["__keys"]):
                data = (text or "").encode()
                positions, hashes = find_anchors(np.frombuffer(data, np.uint8), length)
                for position in positions[np.isin(hashes >> KEY_SHIFT, shared.astype(np.uint64))].tolist():
                    left = min(position, length - LEAD)
                    rows.append((data[position:position + LEAD], doc_id, text_hash, position, left, data[position - left:position + length]))
                if len(rows) >= CHUNK_ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    columns = ["lead", "doc_id", "text_hash", "position", "left", "context"]
    copied = copies.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("text_hash").alias("__copied"))
    searched = rows.join(copied, "__id", "left").filter(~F.coalesce(F.array_contains("__copied", F.col("__text_hash")), F.lit(False)))
    # Many anchors travel in one row, which takes half the space of a row for each.
    leads = searched.drop("__copied").mapInPandas(anchors, "part int, lead array<int>, id array<long>").repartition("part")
    same = Window.partitionBy("part", "lead")
    shared = leads.select("part", F.inline(F.arrays_zip("lead", "id"))).select(
        F.col("id").alias("__id"), (F.shiftleft(F.col("part").cast("long"), 32) + F.col("lead").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("key"),
        F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high"))
    keys = shared.filter("low < high").groupBy("__id").agg(F.collect_list("key").alias("__keys"))
    suffixes = rows.join(keys, "__id").mapInPandas(
        contexts, "lead binary, doc_id long, text_hash long, position int, left int, context binary")
    buckets = suffixes.repartitionByRange("lead").sortWithinPartitions("lead", "doc_id")
    whole = copies.select("doc_id", "text_hash", F.lit(WHOLE).alias("position"), F.lit(0).cast("long").alias("mask"))
    return _compare_neighbours(buckets, length).unionByName(whole).groupBy(F.col("doc_id").alias("__id")).agg(
        F.collect_list(F.struct("text_hash", "position", "mask")).alias("__repeats"))


def _string_starts(n_bytes: int, text_hash: int, repeats: list | None, length: int) -> np.ndarray:
    """Sorted starts of the repeated strings in a text."""
    own = [(r["position"], r["mask"]) for r in repeats if r["text_hash"] == text_hash] if repeats is not None else []
    if any(position == WHOLE for position, _ in own):
        return np.arange(max(0, n_bytes - length + 1))
    if not own:
        return np.zeros(0, np.int64)
    position, mask = np.array(own, np.int64).T
    row, bit = np.nonzero(mask[:, None] >> np.arange(length - LEAD + 1) & 1)
    return np.unique(position[row] + bit - (length - LEAD))


def _removed(data: np.ndarray, text_hash: int, repeats: list | None, length: int) -> np.ndarray:
    """Which bytes of a text lie in a repeated string."""
    change = np.zeros(len(data) + 1, np.int64)
    starts = _string_starts(len(data), text_hash, repeats, length)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change)[:-1] > 0


def _long_passages(text: bytes, text_hash: int, repeats: list | None, length: int, over_words: int) -> np.ndarray:
    """Which bytes lie in a passage of more than ``over_words`` whole words of which every string is repeated."""
    removed = np.zeros(len(text), bool)
    starts = _string_starts(len(text), text_hash, repeats, length)
    for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []:
        begin, end = int(run[0]), int(run[-1]) + length
        # A word that the passage has only a part of stays.
        if begin and not text[begin - 1:begin].isspace():
            begin += len(re.match(rb"\S*", text[begin:end])[0])
        # The space before the passage keeps the words on both sides apart.
        begin += len(re.match(rb"\s*", text[begin:end])[0])
        if not text[end:end + 1].isspace() and end < len(text):
            end -= len(text[begin:end]) - len(re.sub(rb"\S+\Z", b"", text[begin:end]))
        if len(text[begin:end].split()) > over_words:
            removed[begin:end] = True
    return removed


#: Stands for a null id, which counts as the smallest.
_NO_ID = -(1 << 63)


def _with_repeats(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``__text_hash`` and ``__repeats`` of each row."""
    if not LEAD <= length <= LEAD + 62:
        raise ValueError(f"length must be from {LEAD} to {LEAD + 62} bytes")
    doc_id, text = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)), F.coalesce(text_col, F.lit(""))
    copies = _later_copies(docs.select(doc_id.alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash")))
    # Every step that reads texts takes all columns of these rows, so that they are shuffled once for all.
    rows = docs.withColumns({"__id": doc_id, "__text_hash": F.xxhash64(text)}).repartition("__id")
    return rows.join(find_repeats(rows, copies, length, text_col), "__id", "left").drop("__id")


def cut_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for each row.

    A null text is empty. A null id counts as the smallest. Rows with equal ids
    don't remove each other's text.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text_hash, text, repeats in zip(batch["__text_hash"], batch["text"], batch["__repeats"]):
                data = np.frombuffer(text.encode(), np.uint8)
                removed = _removed(data, text_hash, repeats, length)
                spans = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].sum())
                rows.append((len(data), int(removed.sum()), spans, hashlib.sha256(data[~removed].tobytes()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    chosen = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    cut_rows = _with_repeats(chosen, length, "doc_id", "text").mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return cut_rows.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def without_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", over_words: int = 0) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text_col``; a character cut in half goes as a whole.

    With ``over_words``, only repeated passages of more words than that go, so
    common phrases stay.
    """

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, text_hash, own in zip(*(batch.column(name).to_pylist() for name in (text_col, "__text_hash", "__repeats"))):
                if text is not None and own is not None:
                    data = np.frombuffer(text.encode(), np.uint8)
                    gone = _long_passages(data.tobytes(), text_hash, own, length, over_words) if over_words else _removed(data, text_hash, own, length)
                    text = data[~gone].tobytes().decode("utf-8", "ignore")
                texts.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(texts, batch.column(name).type) if name == text_col else batch.column(name) for name in columns], columns)

    columns = docs.columns
    # Whatever a caller does with the result, this step reads all columns, so it takes the same shuffled rows as those before it.
    return _with_repeats(docs, length, id_col, text_col).mapInArrow(remaining, docs.schema)
