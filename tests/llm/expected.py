"""Plain single-machine versions of the corpus operators, to compare results with."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import zlib
from collections import defaultdict

import numpy as np

SPACE = re.compile(r"[\x20\x09-\x0D]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def crc_of(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def rank_encoding(path: str, pattern: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def library_ids(path: str, texts: list[str], end_id: int) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [[*found.ids, end_id] for found in tokenizer.encode_batch(texts, add_special_tokens=False)]


def exact_groups(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, bool, str]]:
    """``keep_id, group_size, kept, text_sha256`` by id."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), doc_id))
    return {doc_id: (min(own)[1], len(own), min(own)[1] == doc_id, hashlib.sha256(text.encode()).hexdigest())
            for text, own in groups.items() for _, doc_id in own}


def near_components(docs: list[tuple[int, str | None]], n: int, percent: int) -> dict[int, tuple[int, int]]:
    """``n_shingles, component_id`` by id, from every pair of documents that share a shingle."""
    sets, holders = {}, defaultdict(list)
    for doc_id, text in docs:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(n, len(words))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    root = {doc_id: doc_id for doc_id in sets}

    def find(a: int) -> int:
        while root[a] != a:
            a = root[a]
        return a

    for doc_id, own in sets.items():
        shared = defaultdict(int)
        for shingle in own:
            for other in holders[shingle]:
                shared[other] += 1
        for other, both in shared.items():
            if other < doc_id and 100 * both >= percent * (len(own) + len(sets[other]) - both):
                a, b = sorted((find(doc_id), find(other)))
                root[b] = a
    return {doc_id: (len(own), find(doc_id)) for doc_id, own in sets.items()}


def cut_texts(docs: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int, int, str]]:
    """``n_bytes, n_removed, n_spans, kept_sha256`` by id."""
    first, out = {}, {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if first.setdefault(hash(data[i:i + length]), doc_id) < doc_id:
                gone[i:i + length] = True
        kept = np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def nearest(vectors: dict[int, list[float]], every: int, k: int) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(sorted(vectors))
    units = np.array([vectors[i] for i in ids], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    out = {}
    for at in np.flatnonzero(ids % every == 0):
        near = units @ units[at]
        order = [j for j in np.lexsort((ids, -near.round(12))) if j != at][:k]
        out[int(ids[at])] = [(int(ids[j]), float(near[j])) for j in order]
    return out
