"""Reuse of word ids agrees with encoding whole texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotwise.llm.encoding import library_encoder, pack_ids, read_file
from lotwise.llm.transducer import SPLIT_PATTERN, parse_ranks, text_encoder

#: Made up for the test: capitals, marks after letters and signs, contractions and odd spaces.
TEXTS = ["", " ", "A.", ". ,a", " a, B!", "É, é.", "don't, DON'T. x'S, ", "İ. ß, ΑΣ. ΑΣ,", "a  b, ", "<|endoftext|>. x", "a.\n.b,", "N.A.S.A., U.S.", "The the THE, the.",
         "a\n\nb \n c\t\td\r\n 'tis \n'tis .'tis", "e\u0301te\u0301 abc\u0448 12ab34 x_y", "a\u00a0b  \u2003 c", "\u00b5m 5\u00ba \u00d7 \u00df\u00c5 \u0130x", "end \n", "x" * 300]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_ids_equal_text_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, encoder = Tokenizer.from_file(path), library_encoder(read_file(path))
    plain.encode_special_tokens = True
    for text in TEXTS:
        assert encoder.encode_text(text) == pack_ids(plain.encode(text, add_special_tokens=False).ids)


def test_any_text_has_the_ids_of_the_libraries():
    import tiktoken

    folder = os.environ["TOKENIZER_DIR"]
    pairs = []
    for name in ["word_bpe_49k.json", "byte_bpe_50k.json"]:
        plain = Tokenizer.from_file(os.path.join(folder, name))
        plain.encode_special_tokens = True
        pairs.append((library_encoder(read_file(os.path.join(folder, name))), lambda text, plain=plain: plain.encode(text, add_special_tokens=False).ids))
    ranks = parse_ranks(read_file(os.path.join(folder, "byte_bpe_multi_50k.tiktoken")))
    pairs.append((text_encoder(ranks), tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary))

    @settings(max_examples=1500, deadline=None, database=None)
    @given(st.text(st.sampled_from("aabeStT'' \n\n  \t\r.,-1_\u00e9\u00df\u00b5\u00aa\u0301\u0448\u00a0\u2003\u0085\x1c\u4e2d\u00b2\U0001f600"), max_size=14))
    def check(text):
        for encoder, plain in pairs:
            assert encoder.encode_text(text) == pack_ids(plain(text))

    check()
