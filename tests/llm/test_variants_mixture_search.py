"""Spelling variants, mixtures and ranked search against plain versions, on small tables made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from lotwise.llm.mixing import mix_sources
from lotwise.llm.ranked_search import ranked_search
from lotwise.llm.spelling import spelling_variants

ROW = "doc_id long, text string, source string, word string, size int, n long"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def table(spark, rows):
    """Extra columns bear names that the operators use themselves."""
    return spark.createDataFrame([(i, text, source, "x", 1, 2) for i, text, source in rows], ROW).repartition(3)


# Spelling variants ----------------------------------------------------------

def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts: list[str | None], min_length: int, min_count: int, ratio: int) -> dict:
    counts = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", lower(text or "")))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_letter_apart(w, v)] for w in words}
    form = {}
    for w, own in near.items():
        best = min(own, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return out


@pytest.mark.parametrize("cell_letters", [32_768, 40])
def test_spelling_variants_match_all_pairs(spark, cell_letters):
    pick = random.Random(3)
    words = ["".join(pick.choices("abé", k=pick.randint(5, 9))) for _ in range(250)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa"]
    words += ["abababab", "ababababa", "z" * 3000, "z" * 3001, "×" * 7]
    texts = [None, "", "  ", *(" ".join(pick.choices(words, [1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(12))]
    texts += [f"{'z' * 3000}-{'Z' * 3001} 猫{'z' * 3000}"] * 5
    got = spelling_variants(table(spark, [(i, text, "s") for i, text in enumerate(texts)]), 6, 2, 5, cell_letters=cell_letters)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {row[0]: tuple(row[1:]) for row in got.collect()} == plain_variants(texts, 6, 2, 5)


def test_forms_are_followed_to_the_last(spark):
    chain = {"abcdef": 1, "abcdeg": 3, "abcdhg": 9, "abckhg": 27, "abikhg": 81, "jbikhg": 243}
    text = " ".join(word for word, n in chain.items() for _ in range(n))
    got = spelling_variants(table(spark, [(1, text, "s")]), 6, 1, 3)
    assert {row.word: row.root for row in got.collect()} == dict.fromkeys(chain, "jbikhg")


def test_no_words_have_no_variants(spark):
    assert spelling_variants(table(spark, [(1, "a b", "s"), (None, None, None)])).count() == 0
    assert spelling_variants(table(spark, [(1, "a", "s")]).limit(0)).count() == 0


# Mixtures ---------------------------------------------------------------------

def plain_targets(sizes: dict, weights: list[int], percent: int, epochs: int) -> dict:
    """Shares by weight; what a source can't give is shared anew until nothing is over."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, dict.fromkeys(order)
    while True:
        rest = sum(sizes.values()) * percent / 100 - sum(full.values())
        level = rest / sum(weight[s] for s in left) if left else 0
        over = [s for s in left if level * weight[s] > epochs * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in left}
        for s in over:
            full[s] = epochs * sizes[s]
            del left[s]


@pytest.mark.parametrize("percent", [150, 60, 200])
def test_each_source_reaches_its_target(spark, percent):
    pick = random.Random(percent)
    names = ["hot"] * 6 + ["a", "b", "\U0001f642", "￮", None, ""]
    rows = [(i, " \n".join(["w x"] * pick.randint(0, 40)), pick.choice(names)) for i in range(300)]
    rows += [(None, None, None), (None, "one two", "a"), (None, "one two", "a"), (7, "\t", "empty"), (900, "w " * 5000, "b")]
    docs = table(spark, rows)
    got = mix_sources(docs, percent=percent).collect()
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((i or -1, len((t or "").replace(" ", "").split())) for i, t, _ in rows)
    sizes, source_of = defaultdict(int), defaultdict(set)
    for doc_id, text, source in rows:
        sizes[source] += len((text or "").replace(" ", "").split())
        source_of[doc_id, len((text or "").replace(" ", "").split())].add(source)
    targets = plain_targets(sizes, [5, 2, 1], percent, 2)
    taken = defaultdict(int)
    for row in got:
        own = [s for s in source_of[row.doc_id, row.size] if sizes[s] == row.source_size and math.isclose(targets[s], row.target, rel_tol=1e-9)]
        assert len(own) == 1 and 0 <= row.taken <= 2 * row.size
        taken[own[0]] += row.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1
    again = mix_sources(docs.repartition(7), percent=percent).collect()
    assert Counter(again) == Counter(got)


def test_an_empty_table_mixes_to_nothing(spark):
    assert mix_sources(table(spark, [(1, "a", "s")]).limit(0)).count() == 0
    assert [tuple(r) for r in mix_sources(table(spark, [(1, None, None)])).collect()] == [(1, 0, 0, 0.0, 0)]


# Ranked search ------------------------------------------------------------------

def plain_search(docs: list[tuple], items: list[tuple], k: int) -> set:
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower(text or ""))
    own = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in own), sum(c.total() for _, c in own)
    holders = Counter(term for _, c in own for term in c)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, counts in own:
            norm = 25 + 75 * counts.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * norm))
                        for t in split(text) if t in counts)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("block_bytes", [2**24, 300])
def test_search_matches_scores_of_all_documents(spark, block_bytes):
    pick = random.Random(9)
    words = [f"w{i}" for i in range(200)] + ["The", "the", "Été", "猫", "x-y", "A_b"]
    odds = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(pick.choices(words, odds, k=pick.randint(0, 120)))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(2**60 + 1, docs[5][1]), (None, docs[5][1]), (2000, None), (2001, "w3 " * 20_000)]
    items = [(i, " ".join(pick.choices(words, k=pick.randint(1, 30)))) for i in range(25)]
    items += [(50, docs[5][1]), (2**60 + 1, "unknown"), (52, ""), (53, None), (54, "w1 w1 w2")]
    queries = spark.createDataFrame([(i, text, 1, 2) for i, text in items], "item_id long, text string, score int, doc_id int")
    got = ranked_search(table(spark, [(i, text, "s") for i, text in docs]), queries.unionByName(queries), k=10, block_bytes=block_bytes)
    assert {tuple(row) for row in got.collect()} == plain_search(docs, items, 10)


def test_search_without_documents_or_items(spark):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    docs = table(spark, [(1, "a", "s"), (2, None, "s")])
    assert ranked_search(docs.limit(0), queries).count() == 0
    assert ranked_search(docs, queries.limit(0)).count() == 0
    assert ranked_search(docs, queries).columns == ["item_id", "rank", "doc_id", "score"]
