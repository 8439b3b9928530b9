"""Token ids of a corpus as compact binary blocks in document order.

Three tables lie in one folder. ``codebook`` has the code length of each id,
from its count in the whole corpus. ``blocks`` has runs of documents: their
ids, token counts, the packed bits and a bit offset every few hundred tokens;
each block can be read by itself. ``shard`` numbers the range of documents
that a task wrote, so a document's place in the whole corpus follows from the
shards' totals. Blocks are Parquet rows, hence any file system that Spark
knows can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.encoding import library_encoder, pack_ids, read_file
from lotwise.llm.huffman import CHECKPOINT_TOKENS, Codebook, code_lengths

#: Packed bytes after which a block ends; a longer document is a block of its own.
BLOCK_BYTES = 1 << 20

#: Documents whose ids are counted or packed in one go.
JOINED_ROWS = 256

BLOCK_SCHEMA = ("shard int, block int, doc_ids array<long>, n_tokens array<long>, n_bytes array<long>, "
                "checkpoints array<long>, bits binary")


def narrowed(ids: bytes) -> bytes:
    """Ids in two bytes each instead of four if all fit."""
    wide = np.frombuffer(ids, "<u4")
    return ids if wide.max(initial=0) >> 16 else wide.astype("<u2").tobytes()


def _joined(rows: pd.DataFrame) -> np.ndarray:
    """The ids of some rows, one after another."""
    return np.concatenate([np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4") for ids, n in zip(rows["ids"], rows["n_tokens"])])


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids`` of each row with ``end_id`` at the end; a null text has that id only.

    ``ids`` has two bytes for each id, or four if one of them needs more.
    """
    spec = read_file(tokenizer_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = library_encoder(spec), pack_ids([end_id])
        for batch in batches:
            ids = [encoder.encode_text(text) + end for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [len(own) // 4 for own in ids], "ids": [narrowed(own) for own in ids]})

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return chosen.mapInPandas(run, "doc_id long, n_tokens long, ids binary")


def count_ids(tokens: DataFrame) -> DataFrame:
    """``id, n`` over all rows; each task adds up its own first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, len(batch), JOINED_ROWS):
                own = np.bincount(_joined(batch[at:at + JOINED_ROWS]), minlength=len(total))
                own[: len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    return tokens.select("n_tokens", "ids").mapInPandas(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def load_codebook(spark: SparkSession, folder: str) -> Codebook:
    """The code of a folder; it has a row for each id of the vocabulary at most."""
    rows = spark.read.parquet(f"{folder}/codebook").toPandas()
    return Codebook(rows["id"].to_numpy(), rows["n_bits"].to_numpy())


def write_id_files(tokens: DataFrame, folder: str) -> None:
    """Write ``doc_id, n_tokens, ids`` rows in ascending order of ``doc_id``, null first.

    ``tokens`` is read twice, so it should be a stored table.
    """
    spark = tokens.sparkSession
    counts = count_ids(tokens).toPandas()
    counts["n_bits"] = code_lengths(counts["n"].to_numpy())
    spark.createDataFrame(counts, "id long, n long, n_bits long").coalesce(1).write.parquet(f"{folder}/codebook")
    symbols, lengths = counts["id"].to_numpy(), counts["n_bits"].to_numpy()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code, shard, block, held, size = Codebook(symbols, lengths), TaskContext.get().partitionId(), 0, [], 0

        def row() -> pd.DataFrame:
            ids, tokens_of, bits, checkpoints = zip(*held)
            return pd.DataFrame({
                "shard": [shard], "block": [block], "doc_ids": [[None if pd.isna(i) else int(i) for i in ids]],
                "n_tokens": [list(tokens_of)], "n_bytes": [[len(b) for b in bits]],
                "checkpoints": [np.concatenate(checkpoints)], "bits": [b"".join(bits)]})

        for part in (batch.iloc[at:at + JOINED_ROWS] for batch in batches for at in range(0, len(batch), JOINED_ROWS)):
            n_tokens = part["n_tokens"].to_numpy(np.int64)
            packed = code.pack(_joined(part), n_tokens)
            for doc_id, n, (bits, checkpoints) in zip(part["doc_id"], n_tokens, packed):
                held.append((doc_id, n, bits, checkpoints))
                size += len(bits)
                if size >= BLOCK_BYTES:
                    yield row()
                    block, held, size = block + 1, [], 0
        if held:
            yield row()

    # Ids are packed after the shuffle: to find the ranges, Spark runs everything before it twice.
    ordered = tokens.select("doc_id", "n_tokens", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "ids")
    # The bits are as short as they get, so no second compression.
    ordered.mapInPandas(pack, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document; ``start`` counts the ids of all documents before it."""
    code = load_codebook(spark, folder)
    symbols, lengths = code.symbols, code.length_of[code.symbols]
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    # One row for each block and no more, without the bits.
    sizes = blocks.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    within = F.sum("size").over(Window.partitionBy("shard").orderBy("block")) - F.col("size")
    starts = sizes.select("shard", "block", within.alias("within")).join(shards.select("shard", before.alias("before")), "shard")
    # A few numbers for each megabyte of bits go to the tasks, so the bits stay where they are read.
    placed = blocks.join(F.broadcast(starts.select("shard", "block", (F.col("before") + F.col("within")).alias("start"))), ["shard", "block"])

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = Codebook(symbols, lengths)
        for batch in batches:
            for block in batch.itertuples(index=False):
                n_tokens, n_bytes = np.asarray(block.n_tokens, np.int64), np.asarray(block.n_bytes, np.int64)
                parts = -(-n_tokens // CHECKPOINT_TOKENS)
                part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                counts = np.minimum(np.repeat(n_tokens, parts) - part * CHECKPOINT_TOKENS, CHECKPOINT_TOKENS)
                offsets = np.asarray(block.checkpoints, np.int64) + 8 * np.repeat(np.cumsum(n_bytes) - n_bytes, parts)
                ids = code.unpack(block.bits, offsets, counts).astype("<u4")
                ends = np.cumsum(n_tokens)
                yield pd.DataFrame({"doc_id": pd.array(block.doc_ids, "Int64"), "start": block.start + ends - n_tokens, "n_tokens": n_tokens,
                                    "ids": [ids[end - n:end].tobytes() for end, n in zip(ends, n_tokens)]})

    columns = ["doc_ids", "n_tokens", "n_bytes", "checkpoints", "bits", "start"]
    return placed.select(columns).mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids binary")


def with_checksum(read: DataFrame) -> DataFrame:
    """``ids`` replaced by ``ids_crc32``, the unsigned CRC-32 of their bytes."""
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
