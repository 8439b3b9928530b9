"""Token ids of whole texts, computed once for each distinct piece.

The tokenizers used here cut a text before its last white space ahead of a
word, and between a letter and a sign or digit after it. Texts are cut at these
places, and the ids of a piece are looked up when it was seen before. Ids are
little-endian unsigned 32-bit integers in ``bytes``.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Sequence

#: Pieces remembered by one task; the memory starts anew beyond it, which changes no result.
REMEMBERED_PIECES = 500_000

#: Characters of the longest piece that is remembered.
REMEMBERED_LENGTH = 64

#: Letters up to U+00FF. They have no parts that Unicode normalisation would change.
LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"

#: A word of such letters, another run without white space, or white space that no word takes.
PIECE = re.compile(rf"[\t-\r ]?[{LETTERS}]++(?![^\x00-\xff])|[\t-\r ]?[^\t-\r ]+|[\t-\r ]+(?=[\t-\r ][^\t-\r ])|[\t-\r ]+")

PLAIN_WORD = re.compile(rf" ?[{LETTERS}]+")

#: White space beyond ASCII, and separators that only some libraries count as such.
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceMemo(dict):
    """Ids by piece of text; None for a piece with unusual white space, whose text must be encoded in one go."""

    def __init__(self, encode: Callable[[str], Sequence[int]], encode_word: Callable[[str], Sequence[int]],
                 limit: int = REMEMBERED_PIECES) -> None:
        """``encode`` takes any text, ``encode_word`` only letters up to U+00FF with or without a space before them."""
        super().__init__()
        self.encode = encode
        self.encode_word = encode_word
        self.limit = limit

    def __missing__(self, piece: str) -> bytes | None:
        if PLAIN_WORD.fullmatch(piece):
            ids = pack_ids(self.encode_word(piece))
        elif OTHER_SPACE.search(piece):
            return None
        elif piece[0] in "\t\n\v\f\r" and not piece[1:2].isspace() and len(piece) > 1:
            # Only a space is joined with the word after it.
            return self[piece[0]] + self[piece[1:]]
        else:
            ids = pack_ids(self.encode(piece))
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids

    def encode_text(self, text: str) -> bytes:
        """Ids of a whole text."""
        try:
            return b"".join(map(self.__getitem__, PIECE.findall(text)))
        except TypeError:  # a piece has no ids of its own
            return pack_ids(self.encode(text))


def library_encoder(tokenizer_json: str) -> PieceMemo:
    """Encoder for the contents of a ``tokenizers`` JSON file.

    No special tokens are added, and their strings in a text are ordinary text.
    Plain words go straight to the file's model, in the alphabet that its
    earlier steps give them letter by letter.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    model, normalizer, splitter = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer

    def prepared(text: str) -> str:
        return splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[0][0]

    alphabet = {ord(letter): prepared(letter) for letter in map(chr, range(256)) if PLAIN_WORD.fullmatch(letter)}
    alphabet[ord(" ")] = prepared(" a").removesuffix(prepared("a"))
    return PieceMemo(lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
                     lambda word: [token.id for token in model.tokenize(word.translate(alphabet))])


def read_file(path: str) -> str:
    """Contents of a vocabulary file; its size doesn't depend on the corpus, so tasks carry it."""
    with open(path, encoding="utf-8") as file:
        return file.read()
