"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The last token of every prefix of a piece is unique: it is the one token that
ends there and forms, with the last token before it, a pair that merging keeps
apart. Reading a byte thus extends a small set of open positions, those from
which a longer token could still start. Tokens that all open positions agree
on are emitted. States are built when first reached, so only the part of the
machine that a corpus uses exists, and no token waits for longer than the
longest vocabulary entry.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.encoding import PieceMemo, read_file

#: How a text is cut into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Above every rank.
NEVER = 1 << 40

#: Transitions that one task keeps; beyond it the machine is built anew.
TRANSITION_LIMIT = 400_000


def parse_ranks(lines: str) -> dict[bytes, int]:
    """Ranks by token from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}


class Transducer:
    """Encodes pieces of bytes; a state is a tuple (emitted token before it, open bytes, open positions)."""

    def __init__(self, ranks: dict[bytes, int], limit: int = TRANSITION_LIMIT) -> None:
        self.ranks = ranks
        self.limit = limit
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.ends: dict[bytes, list[tuple[bytes, int]]] = {b"": []}
        self.starts: dict[bytes, list[tuple[bytes, int]]] = {}
        self.reset()

    def reset(self) -> None:
        self.states = {(b"", b"", ((0, ()),)): 0}
        self.steps: list[dict[int, tuple[int, list[int]]]] = [{}]
        self.keys = list(self.states)
        self.built = 0

    def merged(self, piece: bytes, until: int = 1) -> list[bytes]:
        """Plain merging, lowest rank first, down to ``until`` parts; the definition that the machine compiles."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that stood at the left (0) or right (-1) end of ``token`` while it was merged.

        Each comes with the rank of the merge that ended it. A token that
        merging never makes has no parts.
        """
        parts, ended = [], NEVER
        if self.merged(token) == [token]:
            parts, part = [(token, NEVER)], token
            while len(part) > 1:
                ended, part = self.ranks[part], self.merged(part, 2)[side]
                parts.append((part, ended))
        return parts

    def stays_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging ``left + right`` gives these two tokens: no merge across the border comes in time."""
        ends, starts = self.ends.get(left), self.starts.get(right)
        if ends is None:
            ends = self.ends[left] = self.edge(left, -1)
        if starts is None:
            starts = self.starts[right] = self.edge(right, 0)
        for a, a_ended in ends:
            for b, b_ended in starts:
                rank = self.ranks.get(a + b, NEVER)
                if rank < a_ended and rank <= b_ended and rank != NEVER:
                    return False
        return bool(starts)

    def build(self, state: int, byte: int) -> tuple[int, list[int]]:
        """The transition of ``state`` on ``byte``: next state and emitted ids."""
        before, text, places = self.keys[state]
        text += bytes([byte])
        open_places, end = [], None
        for place in places:
            start, chain = place
            token = text[start:]
            if end is None and token in self.ranks and self.stays_apart(chain[-1] if chain else before, token):
                end = (*chain, token)
            if token in self.openings:
                open_places.append(place)
        if end is None:
            raise ValueError("the ranks do not describe a byte-level BPE vocabulary")
        agreed = len(end)
        for _, chain in open_places:
            agreed = min(agreed, len(chain))
            while chain[:agreed] != end[:agreed]:
                agreed -= 1
        emitted = end[:agreed]
        cut = sum(map(len, emitted))
        open_places.append((len(text), end))
        if agreed:
            before, text = emitted[-1], text[cut:]
            open_places = [(start - cut, chain[agreed:]) for start, chain in open_places]
        if all(chain for _, chain in open_places):
            before = b""
        key = (before, text, tuple(open_places))
        target = self.states.setdefault(key, len(self.keys))
        if target == len(self.keys):
            self.keys.append(key)
            self.steps.append({})
        self.built += 1
        self.steps[state][byte] = step = (target, [self.ranks[token] for token in emitted])
        return step

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if self.built >= self.limit:
            self.reset()
        state, ids, steps = 0, [], self.steps
        for byte in piece:
            state, emitted = steps[state].get(byte) or self.build(state, byte)
            if emitted:
                ids += emitted
        return ids + [self.ranks[token] for token in self.keys[state][2][-1][1]]


def text_encoder(ranks: dict[bytes, int]) -> PieceMemo:
    """Encoder of whole texts, each piece of ``SPLIT_PATTERN`` by itself."""
    import regex

    machine, pieces = Transducer(ranks), regex.compile(SPLIT_PATTERN)

    def encode(text: str) -> list[int]:
        return [i for piece in pieces.findall(text) for i in machine.encode(piece.encode())]

    return PieceMemo(encode, lambda word: machine.encode(word.encode()))


class StreamDecoder:
    """Turns ids into text piece by piece, holding back a character until its last byte has come.

    The state is the number of bytes that the open character still lacks.
    Ids outside the vocabulary raise KeyError; broken UTF-8 becomes U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]) -> None:
        self.tokens = tokens
        self.held = b""

    @staticmethod
    def open_bytes(data: bytes) -> int:
        """Bytes at the end of ``data`` that begin a character which needs more."""
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:
                return back if (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4) > back else 0
            if byte < 0x80:
                return 0
        return 0

    def feed(self, ids: Iterable[int]) -> str:
        data = self.held + b"".join(map(self.tokens.__getitem__, ids))
        end = len(data) - self.open_bytes(data)
        self.held = data[end:]
        return data[:end].decode("utf-8", "replace")

    def finish(self) -> str:
        text, self.held = self.held.decode("utf-8", "replace"), b""
        return text


def decode_stream(decoder: StreamDecoder, ids: np.ndarray, step: int = 65_536) -> Iterator[str]:
    for at in range(0, len(ids), step):
        yield decoder.feed(ids[at:at + step].tolist())
    yield decoder.finish()


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` for each row, and
    ``ids`` (little-endian unsigned 32-bit integers) when ``keep_ids`` is set.
    A null text counts as empty: no tokens and the digest of no bytes. Null and
    repeated ids are kept as they are. Nothing is shuffled.
    """
    lines = read_file(ranks_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = parse_ranks(lines)
        encoder, tokens = text_encoder(ranks), {i: token for token, i in ranks.items()}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoder.encode_text(text)
                decoded = hashlib.sha256()
                for part in decode_stream(StreamDecoder(tokens), np.frombuffer(ids, "<u4")):
                    decoded.update(part.encode())
                row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest())
                rows.append((*row, ids) if keep_ids else row)
            columns = ["n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * keep_ids]
            out = pd.DataFrame(rows, columns=columns)
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    extra = ", ids binary" if keep_ids else ""
    return chosen.mapInPandas(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + extra)
