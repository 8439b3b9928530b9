"""Packing of tokenised texts into training sequences.

A sequence has three limits: tokens, segments and tokens that bear loss. The
next segment is the one whose demand points most in the direction of the room
that is left, by the dot product of the two vectors. Each task packs the texts
it reads in windows of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.encoding import library_encoder, read_file


@dataclass(frozen=True)
class Limits:
    """Room of one sequence; by default its segments are only limited by its tokens."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


#: Segments that a task holds before it packs them.
WINDOW_SEGMENTS = 4096


def fill_sequences(demand: np.ndarray, limits: Limits, cut: bool, finish: bool) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int]]]:
    """Pack rows of (tokens, loss tokens) into sequences of (row, start, length) parts.

    With ``cut`` a segment may continue in a later sequence. Sequences are then
    full, and what is left at the end becomes shorter ones whose lengths are
    powers of two, which need no padding. Without it segments stay whole; one
    that exceeds a limit raises ValueError. Unless ``finish`` is set, rows that
    would leave a sequence half empty are returned as (row, start) for later.
    Loss tokens are taken to lie at a segment's end.
    """
    tokens, loss = demand[:, 0].astype(np.int64), demand[:, 1].astype(np.int64)
    if not cut and len(demand) and (tokens.max() > limits.tokens or loss.max() > limits.loss_tokens):
        raise ValueError("a segment is larger than a sequence")
    left, starts, sequences = tokens.copy(), np.zeros_like(tokens), []
    waiting = tokens > 0
    room_of = np.array([limits.tokens, limits.loss_tokens, limits.segments], float)
    while waiting.any():
        total = int(left[waiting].sum())
        if total < limits.tokens and not finish:
            break
        room = np.array([min(limits.tokens, 1 << total.bit_length() - 1) if cut else limits.tokens, limits.loss_tokens, limits.segments])
        parts: list[tuple[int, int, int]] = []
        while room.min() > 0 and waiting.any():
            rows = np.flatnonzero(waiting)
            needs = np.stack([left[rows], np.minimum(loss[rows], left[rows]), np.ones_like(rows)], axis=1)
            fits = (needs <= room).all(axis=1)
            if fits.any():
                score = np.where(fits, needs / room_of @ (room / room_of), -1.0)
                at = int(score.argmax())
                row, length = int(rows[at]), int(needs[at, 0])
            elif cut:
                # The largest segment gives its beginning, which has the fewest loss tokens.
                at = int(needs[:, 0].argmax())
                row = int(rows[at])
                length = int(min(room[0], needs[at, 0] - needs[at, 1] + room[1]))
            else:
                break
            borne = max(0, min(int(loss[row]), int(left[row])) - (int(left[row]) - length))
            parts.append((row, int(starts[row]), length))
            room -= np.array([length, borne, 1])
            starts[row] += length
            left[row] -= length
            loss[row] -= borne
            waiting[row] = left[row] > 0
        sequences.append(parts)
    return sequences, [(int(row), int(starts[row])) for row in np.flatnonzero(waiting)]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, limits: Limits = Limits(),
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text, add ``end_id`` and pack all ids, cutting texts where a sequence ends.

    Every token but a document's first bears loss. Returns a row per piece:
    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``. A
    null or empty text is one piece with the end id. Repeated rows are packed
    as often as they occur.
    """
    spec = read_file(tokenizer_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = library_encoder(spec), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        # Of each waiting document: id, ids, where its rest begins.
        held: list[tuple[int | None, bytes, int]] = []

        def pack(finish: bool) -> pd.DataFrame:
            nonlocal held, sequence
            demand = np.array([(n := len(ids) // 4 - start, n - (start == 0)) for _, ids, start in held], np.int64).reshape(-1, 2)
            sequences, rest = fill_sequences(demand, limits, True, finish)
            rows = []
            for parts in sequences:
                offset = 0
                for row, start, length in parts:
                    doc_id, ids, skipped = held[row]
                    start += skipped
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4, sequence, offset))
                    offset += length
                sequence += 1
            held = [(held[row][0], held[row][1], held[row][2] + start) for row, start in rest]
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                held.append((None if pd.isna(doc_id) else int(doc_id), encoder.encode_text(text) + end, 0))
                if len(held) >= WINDOW_SEGMENTS:
                    yield pack(False)
        yield pack(True)

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return chosen.mapInPandas(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
