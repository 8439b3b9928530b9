"""Spelling variants among the words of a corpus.

Two words that are one letter apart agree in a whole half: in the first half
where the letter comes later, else in the second. Words are therefore dealt out
by their halves, and each task looks for neighbours among the words it holds. It
keeps one set of words, as bits, for every letter at every position. Going
through a word letter by letter, it then carries the sets of words that have
agreed so far and of those that have differed once, 64 words at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.storage import stored

#: Every Latin-1 character as a letter of a word (A-Z as a-z, and U+00C0 to U+00FF) or as a space between words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))

#: Distinct words that a counting task holds before it passes them on.
HELD_WORDS = 100_000

#: Letters of the words that are compared with each other in one step.
CELL_LETTERS = 32_768


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """``word, n``: words of ``min_length`` letters or more that occur ``min_count`` times or more.

    Words are runs of Latin letters, with A-Z in lower case. A null text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def rows() -> pa.RecordBatch:
            kept = {word: n for word, n in counts.items() if len(word) >= min_length}
            return pa.RecordBatch.from_arrays([pa.array([word.decode("latin-1") for word in kept], pa.string()),
                                               pa.array(list(kept.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(text.encode("latin-1", "replace").translate(LETTERS).split())
                if len(counts) >= HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    found = docs.select(F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _cells(words: DataFrame, cell_letters: int) -> DataFrame:
    """Words (``word, n``) with the cells in which they are compared.

    A cell is for words of ``short`` letters, which ask for neighbours, and
    words of one letter more. They share a half on one ``side``. A half that too
    many words have is compared part by part: row ``i`` of the asking words
    with row ``j`` of the others.
    """
    sized = words.withColumn("length", F.length("word"))
    roles = sized.withColumn("short", F.explode(F.array(F.col("length"), F.col("length") - 1)))
    half = F.floor(F.col("short") / 2).cast("int")
    tail = F.col("short") - half
    sides = F.array(F.struct(F.lit("first").alias("side"), F.substring("word", F.lit(1), half).alias("half")),
                    F.struct(F.lit("last").alias("side"), F.substring("word", F.col("length") - tail + 1, tail).alias("half")))
    rows = roles.select("word", "n", "length", "short", F.inline(sides))
    halves = rows.groupBy("short", "side", "half").agg(F.count(F.lit(1)).alias("sharing"))
    per_length = halves.groupBy("short").agg(F.ceil(F.sum("sharing") * F.col("short") / (2 * cell_letters)).alias("cells"))
    crowded = halves.withColumn("parts", F.ceil(F.col("sharing") * F.col("short") / (4 * cell_letters))).filter("parts > 1").drop("sharing")
    # Few lengths differ: their sum is at most the number of letters in all words.
    placed = rows.join(F.broadcast(per_length), "short").join(crowded, ["short", "side", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # A crowded half has its cells to itself; the others share cells by their hash.
    own = F.when(F.col("parts") > 1, F.xxhash64("half")).otherwise(F.pmod(F.xxhash64("half"), "cells"))
    part = F.pmod(F.xxhash64("word"), "parts")
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    asks = F.when(F.col("length") == F.col("short"), F.transform(every, lambda j: F.struct(part.alias("i"), j.alias("j"), F.lit(True).alias("asks"))))
    answers = F.transform(every, lambda i: F.struct(i.alias("i"), part.alias("j"), F.lit(False).alias("asks")))
    uses = F.concat(F.coalesce(asks, F.array().cast("array<struct<i:bigint,j:bigint,asks:boolean>>")), answers)
    return placed.select("word", "n", "short", "side", "half", own.alias("cell"), (F.col("parts") > 1).alias("crowded"), F.inline(uses))


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    padded = np.pad(flags, ((0, 0), (0, -flags.shape[1] % 64)))
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _letters(words: np.ndarray, width: int) -> np.ndarray:
    return words.astype(f"U{width}").view(np.uint32).reshape(len(words), width)


def neighbours(asking: np.ndarray, others: np.ndarray, short: int, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in ``asking`` and ``others`` whose words are one letter apart.

    ``asking`` holds words of ``short`` letters; ``others`` also holds some with
    one more. ``start`` has the bits of the words that each one is compared with.
    """
    own, theirs = _letters(asking, short + 1), _letters(others, short + 1)

    def holding(position: int) -> tuple[np.ndarray, np.ndarray]:
        letters = np.unique(theirs[:, position])
        # The last row is for letters that no word has here.
        return letters, np.vstack([_bits(letters[:, None] == theirs[:, position]), np.zeros((1, start.shape[1]), np.uint64)])

    def lookup(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> np.ndarray:
        letters, rows = table
        at = np.minimum(np.searchsorted(letters, wanted), len(letters) - 1)
        return rows[np.where(letters[at] == wanted, at, len(letters))]

    equal, replaced, added = start.copy(), np.zeros_like(start), np.zeros_like(start)
    table = holding(0)
    for i in range(short):
        following = holding(i + 1)
        here, shifted = lookup(table, own[:, i]), lookup(following, own[:, i])
        added = (added | equal) & shifted
        replaced = (replaced & here) | (equal & ~here)
        equal &= here
        table = following
    longer = _bits((theirs[:, short] != 0)[None, :])
    near = (replaced & ~longer) | ((added | equal) & longer)
    row, word = np.nonzero(near)
    which, bit = np.nonzero(np.unpackbits(near[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[which], word[which] * 64 + bit


def _compare_cell(rows: pa.Table) -> pa.Table:
    """``word, n_near, form, form_n``: neighbours found in one cell, with the most frequent of them."""
    short, side = rows["short"][0].as_py(), rows["side"][0].as_py()
    half = rows["half"].combine_chunks().dictionary_encode().indices.to_numpy()
    asks = rows["asks"].to_numpy()
    words, counts = np.array(rows["word"].to_pylist()), rows["n"].to_numpy()
    asking, others = np.flatnonzero(asks), np.flatnonzero(~asks)
    a = b = np.zeros(0, np.int64)
    if len(asking) and len(others):
        a, b = neighbours(words[asking], words[others], short, _bits(half[asking][:, None] == half[others]))
        a, b = asking[a], others[b]
    longer = np.char.str_len(words[b]) > short
    if side == "last":
        # Words that also share their first half meet there.
        width = short // 2
        fresh = ~longer | (words[a].astype(f"U{width}") != words[b].astype(f"U{width}"))
        a, b, longer = a[fresh], b[fresh], longer[fresh]
    # Only the shorter word of two asks.
    a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
    place = np.unique(words, return_inverse=True)[1]
    order = np.lexsort((place[b], -counts[b], place[a]))
    a, b = a[order], b[order]
    firsts = np.flatnonzero(np.diff(place[a], prepend=-1))
    return pa.table({"word": pa.array(words[a[firsts]].tolist(), pa.string()), "n_near": np.diff(firsts, append=len(a)),
                     "form": pa.array(words[b[firsts]].tolist(), pa.string()), "form_n": counts[b[firsts]]})


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a form (``word, form``), each followed to its last one.

    A form is several times as frequent as its word, so chains are short; every round halves what is left of them.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "spelling-roots")
        if not moved.filter("moved").limit(1).count():
            return roots
        roots = moved.drop("moved")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, text_col: str = "text",
                      cell_letters: int = CELL_LETTERS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word that is long and frequent enough.

    Words are near if one inserted, deleted or replaced letter turns one into
    the other; ``n_near`` counts them. ``form`` is the most frequent near word
    (ties: the smallest) if it occurs at least ``ratio`` (2 or more) times as
    often, else null. ``root`` is where forms of forms end, the word itself
    without one. Only the text column is read; repeated rows count as often as
    they occur, and an empty table gives no words.
    """
    words = stored(word_counts(docs, min_length, min_count, text_col), "words")
    keys = ["short", "side", "cell", "crowded", "i", "j"]
    found = _cells(words, cell_letters).groupBy(*keys).applyInArrow(_compare_cell, "word string, n_near long, form string, form_n long")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    clear = -F.col("best.rank") >= ratio * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", F.when(clear, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    joined = judged.join(_roots(judged.filter("form IS NOT NULL")), "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
