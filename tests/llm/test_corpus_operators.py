"""The corpus operators against plain versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwise.llm import content_sort, id_files, licences, near_duplicates, neighbour_graph, packing, quality, repeats, storage, transducer, url_filter
from lotwise.llm.huffman import CHECKPOINT_TOKENS, Codebook, code_lengths
from lotwise.llm.near_duplicates import near_duplicate_groups
from lotwise.llm.shingles import signatures, size_bands
from lotwise.llm.storage import stored
from tests.llm import expected

#: Extra columns bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, content string, salt int, node long, text_hash long"


def made_up_texts() -> list[tuple[int, str | None]]:
    pick = random.Random(5)
    words = ["red", "Blue", "car's", "été", "猫", "x1", "2024", "--", "don't", "🙂"] + [f"w{i}" for i in range(300)]
    base = [" ".join(pick.choices(words, k=60)) for _ in range(6)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two", *base]
    texts += [base[0], base[0].replace(" ", "  "), base[1] + " more", base[2][:200] + base[3][100:], base[4].upper()]
    texts += ["a\n\n  b \r\n c<|endoftext|>", " ".join(pick.choices(words, k=9000))]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "c", 1, 2, 3) for i, text in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """A null id and a row that occurs twice."""
    return spark.createDataFrame([(None, "a b c d e f g", "c", 1, 2, 3), (7, None, "c", 1, 2, 3), (7, None, "c", 1, 2, 3)], SCHEMA)


def by_id(df) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_byte_bpe_matches_the_library(docs, texts, odd):
    path = expected.vocabulary("byte_bpe_multi_50k.tiktoken")
    encoding, got = expected.rank_encoding(path, transducer.SPLIT_PATTERN), by_id(transducer.encode_documents(docs, path))
    for doc_id, text in texts:
        ids = encoding.encode_ordinary(text or "")
        assert got[doc_id] == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                               hashlib.sha256((text or "").encode()).hexdigest())
    assert transducer.encode_documents(odd, path).count() == 3


def test_packing_places_every_token_once(docs, texts, odd):
    path = expected.vocabulary("word_bpe_49k.json")
    ids = dict(zip([i for i, _ in texts], expected.library_ids(path, [text or "" for _, text in texts], 2)))
    pieces, ends, sequences = packing.pack_documents(docs, path, end_id=2).collect(), defaultdict(int), defaultdict(int)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = ids[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (ends[piece.doc_id], len(own))
        assert piece.ids_crc32 == expected.crc_of(own[piece.start:piece.start + piece.length])
        ends[piece.doc_id] += piece.length
    assert ends == {i: len(own) for i, own in ids.items()}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sequences[piece.sequence_id]
        sequences[piece.sequence_id] += piece.length
    assert max(sequences.values()) <= 4096
    assert packing.pack_documents(odd, path, end_id=2).count() == 3


def test_id_files_round_trip(spark, docs, texts, scratch):
    path = expected.vocabulary("byte_bpe_50k.json")
    id_files.tokenize(docs, path, end_id=0).write.parquet(f"{scratch}/tokens")
    id_files.write_id_files(spark.read.parquet(f"{scratch}/tokens"), f"{scratch}/ids")
    got, start = by_id(id_files.with_checksum(id_files.read_id_files(spark, f"{scratch}/ids"))), 0
    for (doc_id, _), ids in zip(texts, expected.library_ids(path, [text or "" for _, text in texts], 0)):
        assert got[doc_id] == (start, len(ids), expected.crc_of(ids))
        start += len(ids)


def test_runs_of_ids_are_packed_together():
    ids, n_ids = np.random.default_rng(8).integers(0, 50, 1500), np.array([0, 700, 1, 0, 799, 0])
    code = Codebook(np.arange(50), code_lengths(np.arange(1, 51)))
    packed = code.pack(ids, n_ids)
    assert len(packed) == len(n_ids)
    for own, (bits, offsets) in zip(np.split(ids, np.cumsum(n_ids)[:-1]), packed):
        counts = np.minimum(len(own) - CHECKPOINT_TOKENS * np.arange(len(offsets)), CHECKPOINT_TOKENS)
        assert len(bits) == (code.length_of[own].sum() + 7) // 8
        assert code.unpack(bits, offsets, counts).tolist() == own.tolist()


def test_exact_duplicates(docs, texts, odd):
    assert by_id(content_sort.mark_duplicates(docs)) == expected.exact_groups(texts)
    kept = content_sort.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, own in expected.exact_groups(texts).items() if own[2]}
    assert content_sort.drop_duplicates(odd).count() == 2


@pytest.mark.parametrize("block_shingles", [2_000_000, 100])
def test_near_duplicates(docs, texts, block_shingles):
    assert by_id(near_duplicate_groups(docs, 4, 85, block_shingles)) == expected.near_components(texts, 4, 85)


def test_near_duplicates_leave_only_their_groups(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(storage, "work_dir", lambda _, name: tempfile.mkdtemp(prefix=f"{name}-", dir=scratch))
    groups = near_duplicate_groups(docs, 4, 85)
    assert [name.rsplit("-", 1)[0] for name in os.listdir(scratch)] == ["near-duplicates"]
    assert groups.count() == docs.count()


def test_repeated_passages(docs, texts, odd):
    assert by_id(repeats.cut_repeats(docs, 50)) == expected.cut_texts(texts, 50)
    assert repeats.without_repeats(docs, 50).columns == docs.columns
    assert repeats.cut_repeats(odd, 50).count() == 3


def test_packed_ids_stay_where_they_are_read(spark, docs, scratch):
    id_files.tokenize(docs, expected.vocabulary("byte_bpe_50k.json"), end_id=70_000).write.parquet(f"{scratch}/tokens")
    id_files.write_id_files(spark.read.parquet(f"{scratch}/tokens"), f"{scratch}/ids")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = id_files.read_id_files(spark, f"{scratch}/ids")
        assert all(struct.unpack("<I", row.ids[-4:]) == (70_000,) and len(row.ids) == 4 * row.n_tokens for row in read.collect())
        plan = read._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "BroadcastHashJoin [shard" in plan and "SortMergeJoin [shard#" not in plan.split("BroadcastExchange")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_texts_are_shuffled_once_to_cut_repeats(spark, docs):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        replaced = repeats.without_repeats(docs, 50).withColumn("salt", F.length("text")).filter("trim(text) != ''")
        for cut in (repeats.cut_repeats(docs, 50), repeats.without_repeats(docs, 50), replaced):
            cut.collect()
            plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
            shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning(__id" in line and "REPARTITION_BY_COL" in line]
            assert len(shuffles) == 3 and sum("ReusedExchange" in line for line in shuffles) == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_only_long_passages_go(spark):
    own = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    phrase, passage = own("phrase", 20), own("passage", 51)
    texts = [f"{own('a', 9)} {phrase} {own('b', 9)} {passage} {own('c', 9)}", f"{own('d', 9)} {phrase} {own('e', 9)}", f"{own('f', 9)} {passage} {own('g', 9)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text.split() for r in repeats.without_repeats(docs, over_words=50).collect()}
    assert got == {0: texts[0].split(), 1: texts[1].split(), 2: f"{own('f', 9)} {own('g', 9)}".split()}


@pytest.mark.parametrize("percent, by_chance", [(80, 300), (85, 30)])
def test_join_keys_seldom_connect_unlike_sets(percent, by_chance):
    pick = np.random.default_rng(3)
    new = lambda n: pick.integers(1 << 63, size=n, dtype=np.uint64)
    keys = lambda own: set(signatures(np.unique(own), percent, size_bands(10_000, percent)).tolist())
    for size in [1, 2, 5, 9, 12, 20, 40, 77, 150, 400] * 5:
        own = new(size)
        for changed in range(size + 1):
            other = np.concatenate([own[changed:], new(pick.integers(changed + 1))])
            if 100 * (size - changed) < percent * (changed + len(other)):
                break
            assert keys(own) & keys(other)
    # Sets made up for the test: a tenth of each are phrases that many texts have.
    common = new(60)
    held = [keys(np.concatenate([new(270), pick.choice(common, 30, replace=False)])) for _ in range(300)]
    assert sum(map(len, held)) - len(set().union(*held)) < by_chance


def test_unlike_texts_leave_large_clusters(spark, monkeypatch):
    compared = []
    block_links = near_duplicates._block_links
    monkeypatch.setattr(near_duplicates, "_block_links", lambda members, *rest: compared.append(members.count()) or block_links(members, *rest))
    # Made up for the test: each pair of texts shares a phrase and nothing else.
    own = lambda i, n: " ".join(f"w{i}x{j}" for j in range(n))
    rows = [(i, f"{own(i, 16)} {own(f'p{i // 2}', 12)}") for i in range(80)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), block_shingles=30).collect()
    assert all(r.component_id == r.doc_id for r in got) and len(got) == 80
    assert not compared


def test_nearest_neighbours(spark):
    pick = random.Random(2)
    vectors = {i: [pick.gauss(0, 1) for _ in range(8)] for i in range(300)}
    vectors[51] = vectors[50]
    rows = [*vectors.items(), (1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (1150, [None] * 8), (None, [1.0] * 8)]
    got = neighbour_graph.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = expected.nearest(vectors, 50, 5)
    assert {r.query_id for r in got} == set(want)
    hits = sum(r.vec_id in dict(want[r.query_id]) for r in got)
    assert hits >= 0.9 * 5 * len(want)
    assert all(abs(dict(want[r.query_id]).get(r.vec_id, r.score) - r.score) < 1e-9 for r in got)


def found_share(spark, vectors: np.ndarray) -> float:
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for row in neighbour_graph.nearest_neighbours(table, every=100).collect():
        got[row.query_id].add(row.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    share = []
    for i in range(0, len(units), 100):
        apart = ((units - units[i]) ** 2).sum(axis=1)
        apart[i] = np.inf
        share.append(len(got[i] & set(np.argsort(apart)[:5].tolist())) / 5)
    return float(np.mean(share))


def test_search_grows_until_neighbours_are_found(spark, monkeypatch):
    for name, least in (("TREES", 1), ("DEGREE", 4), ("SEARCH_STEPS", 1), ("SEARCH_WIDTH", 5)):
        monkeypatch.setattr(neighbour_graph, name, least)
    assert found_share(spark, np.random.default_rng(4).normal(size=(9000, 32))) >= 0.9


def test_neighbours_of_neighbours_meet(spark, monkeypatch):
    shares, descend = [], neighbour_graph._descend

    def share_of(graph) -> float:
        return sum(row.b in nearest[row.a] for row in graph.collect()) / (5 * len(vectors))

    def watched(graph, *rest):
        after = descend(graph, *rest)
        shares.append((share_of(graph), share_of(after)))
        return after

    vectors = np.random.default_rng(6).normal(size=(3000, 24))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = [set(row) for row in np.argsort(-(units @ units.T), axis=1)[:, 1:6].tolist()]
    monkeypatch.setattr(neighbour_graph, "_descend", watched)
    monkeypatch.setattr(neighbour_graph, "BLOCK_ROWS", 128)
    assert found_share(spark, vectors) >= 0.9
    assert shares and shares[0][1] > shares[0][0]


def test_found_nodes_are_not_broadcast(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(neighbour_graph, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df, name))
    units = spark.createDataFrame([(i, np.array([1, i], np.float32).tobytes()) for i in range(4)], "node long, unit binary")
    links = spark.createDataFrame([(0, 1), (1, 2), (2, 3)], "a long, b long")
    found = neighbour_graph.search(links, units, spark.createDataFrame([(0,)], "start long"), steps=2, width=9)
    assert {row.node for row in found.collect()} == {0, 1, 2}
    joins = [line for plan in plans for line in plan.split("\n") if "LeftAnti" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_nearly_equal_vectors_stay_apart(spark):
    random = np.random.default_rng(5)
    assert found_share(spark, random.normal(size=32) + 0.001 * random.normal(size=(3000, 32))) >= 0.9


def test_quality_is_learned(spark):
    pick = random.Random(3)
    words = [f"{a}{b}" for a in ("ba", "de", "ko", "lu", "mi") for b in ("n", "ra", "st", "vo", "")]
    good = lambda: " ".join(pick.choices(words, k=40)).capitalize() + "."
    bad = lambda: " ".join(pick.choices(["$$$", "BUY", "!!!", "0000"], k=40))
    rows = [(i, good() if i % 2 else bad()) for i in range(400)] + [(1000, None)]
    scored = quality.quality_scores(spark.createDataFrame(rows, "doc_id long, text string"),
                                    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 400]
    assert len(scored) == 401 and all(0 <= r.score <= 1 for r in scored)
    assert sum(r.predicted == r.doc_id % 2 for r in held) >= 0.95 * len(held) > 0


def test_good_documents_are_kept_without_reading_texts_again(spark):
    rows = [(i, f"Word{i} other{i} third{i}." if i % 2 else "!!! $$$ 000 !!! $$$") for i in range(200)]
    rows += [(1, "!!! $$$ 000 !!! $$$"), (None, "Word1 other1 third1."), (None, "!!! $$$ 000 !!! $$$"), (2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = quality.keep_good(table, spark.createDataFrame([(i, i % 2) for i in range(3, 200)], "doc_id long, quality int"))
    assert Counter(map(tuple, kept.collect())) == Counter(row for row in rows if "Word" in (row[1] or ""))
    assert "EvalPython" not in kept._jdf.queryExecution().executedPlan().toString()


def test_stored_tables_are_made_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    sizes = stored(spark.range(0, 5000, 1, 1).mapInPandas(lambda batches: (pd.DataFrame({"n": [len(batch)]}) for batch in batches), "n long"), "sizes")
    found = [row.n for row in sizes.collect()]
    assert sum(found) == 5000 and max(found) <= 1000 and spark.conf.get(setting) == before


def test_features_of_few_rows_are_held_at_once(monkeypatch):
    held, features = [], quality.QualityModel.features

    def watched(model, stats):
        held.append(len(stats))
        return features(model, stats)

    monkeypatch.setattr(quality.QualityModel, "features", watched)
    random = np.random.default_rng(9)
    model = quality.QualityModel(np.zeros(16), np.ones(16), random.normal(size=(16, 8)), np.zeros(8), random.normal(size=9), np.array([-5.0, 5.0]), np.array([0.0, 1.0]))
    stats = random.normal(size=(5000, 16))
    assert np.allclose(model.score(stats), np.interp(features(model, stats) @ model.weights, model.edges, model.levels))
    assert sum(held) == 5000 and max(held) <= 1024


def test_url_rules_and_model(spark):
    urls = ["http://A.Good.org/x?q", "https://good.org", "http://example.org/es/1", "http://example.org/en/12#a", "http://notorg/x", None, "nothing", "a://b.com/fr/é"]
    urls += [f"http://site{i}.org/news/{i}" for i in range(40)] + [f"http://bad{i}.com/de/{i}" for i in range(40)]
    rules = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
    got = by_id(url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules))
    assert [got[i][:4] for i in (0, 2, 3, 7)] == [
        ("a.good.org", "/x", "org/", "allow"), ("example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"), ("b.com", "/fr/é", "com/fr/", "allow")]
    assert got[5][:3] == got[6][:3] == ("", "", None) and got[4][2] is None
    assert len(got) == len(urls) and {own[3] for own in got.values()} == {"allow", "block"}


def test_licence_notices(spark):
    texts = ["Some words.\nReleased under the MIT License.\nMore.", "We talk about a license for driving a car.", None, "",
             "Licensed under the Apache License, Version 2.0."]
    got = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == {(0, 1, "MIT"), (4, 0, "Apache-2.0")}


def test_licence_notices_among_other_words(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
           "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
           "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
           "subject to the following conditions:")
    talk = "We met in the garden of the old house and talked about the weather, the food and the way to the station. " * 3
    texts = ["Copyright (c) 2020 Jane Doe. Released under the MIT License.", f"MIT License\n\n{mit}", talk,
             f"{talk}Licensed under the Apache License, Version 2.0. {talk}", f"{talk}Licensed under CC BY-NC 4.0. {talk}"]
    got = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.family) for r in got} == {(0, "MIT"), (1, "MIT"), (3, "Apache-2.0"), (4, "CC-BY-NC-4.0")}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert content_sort.mark_duplicates(none).count() == near_duplicate_groups(none).count() == repeats.cut_repeats(none).count() == 0
    assert packing.pack_documents(none, expected.vocabulary("word_bpe_49k.json"), end_id=2).count() == 0
    assert licences.find_licences(none).count() == 0
    assert neighbour_graph.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), ()).count() == 0
    assert quality.quality_scores(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_short_documents_leave_little_padding(spark):
    short = spark.createDataFrame([(i, "a b" * (i % 3)) for i in range(6000)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(short, expected.vocabulary("word_bpe_49k.json"), end_id=2).collect()
    filled = defaultdict(int)
    for piece in pieces:
        filled[piece.sequence_id] += piece.length
    room = sum(n if n & (n - 1) == 0 else 4096 for n in filled.values())
    assert sum(filled.values()) > 0.95 * room and max(filled.values()) == 4096
