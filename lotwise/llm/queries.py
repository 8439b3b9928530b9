"""The operators of this package applied to a folder of tables, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lotwise.llm import content_sort, id_files, licences, neighbour_graph, packing, quality, repeats, transducer, url_filter
from lotwise.llm.mixing import mix_sources
from lotwise.llm.near_duplicates import near_duplicate_groups
from lotwise.llm.ranked_search import ranked_search
from lotwise.session import work_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return transducer.encode_documents(_table(spark, base_dir, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), _vocabulary("word_bpe_49k.json"), end_id=2)


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of all documents written as compact files in document order and read back."""
    folder = work_dir(spark, "token-ids")
    tokens = id_files.tokenize(_table(spark, base_dir, "documents"), _vocabulary("byte_bpe_50k.json"), end_id=0)
    tokens.write.option("compression", "zstd").parquet(f"{folder}/tokens")
    id_files.write_id_files(spark.read.parquet(f"{folder}/tokens"), f"{folder}/ids")
    return id_files.with_checksum(id_files.read_id_files(spark, f"{folder}/ids"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return content_sort.mark_duplicates(_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the smallest id among those with nearly the same four-word shingles."""
    return near_duplicate_groups(_table(spark, base_dir, "documents"), n=4, percent=85)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without strings of 50 bytes that an earlier document has."""
    return repeats.cut_repeats(_table(spark, base_dir, "documents"), length=50)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.quality_scores(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbour_graph.nearest_neighbours(_table(spark, base_dir, "embeddings"), every=50, k=5)


#: Sites to keep and to leave out, longest match first.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to keep each page by its address."""
    return url_filter.judge_urls(_table(spark, base_dir, "pages"), URL_RULES)


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its licence family."""
    return licences.find_licences(_table(spark, base_dir, "documents"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    return mix_sources(_table(spark, base_dir, "documents"), weights=(5, 2, 1), percent=150, epochs=2)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_search(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), k=10)
