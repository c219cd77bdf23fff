"""Encoding and decoding against the tokenizers library on whole texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailspark.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def _texts():
    # Made-up texts, some with special-token strings, odd white space and unsplit stretches.
    rng = random.Random(3)
    syllables = ["th", "an", "ing", "é", "ß", "Σ", "ς", "1", "2", "'s", "!", "中", "文", "é", "́", "x" * 9]
    word = lambda n: "".join(rng.choice(syllables) for _ in range(n))
    odd = ["", None, " ", "  ", "a b\u001cc\u0085d", "<|endoftext|> a<|startoftext|>b", "I'LL they'Re 'd", "ΑΣ ΑΣΑ", "İstanbul", "a\x00b"]
    prose = [" ".join(word(rng.randint(1, 6)) for _ in range(n)) for n in (3, 50, 900)]
    letters = "".join(rng.choice("thaninge") for _ in range(5000))
    return odd + prose + [letters, "x" * 3000, "so " + letters + "!" + letters[:700] + " end", word(3000), letters[:900] + "<|endoftext|>" + letters[:40]]


@pytest.mark.parametrize("leaf_chars", [1 << 16, 200])
def test_equals_the_library(spark, vocabulary, leaf_chars):
    library = Tokenizer.from_file(vocabulary)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 0, "u") for i, t in enumerate(texts)], "doc_id long, text string, row int, decoded string")
    rows = bpe.decode_ids(bpe.encode_texts(docs, vocabulary, leaf_chars=leaf_chars), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.token_ids), "<u4").tolist() == want, repr(texts[row.doc_id])[:80]
        assert row.n_tokens == len(want)
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_join_of_parts_is_exact(vocabulary):
    encoder = bpe.Encoder(open(vocabulary).read())
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(rng.choice(["thaing", "ab", "etaoinshrdlu"])) for _ in range(rng.randint(2, 120)))
        size = rng.randint(1, 20)
        cuts = [text[i : i + size] for i in range(0, len(text), size)]
        parts = [encoder.piece(c, i == len(cuts) - 1) for i, c in enumerate(cuts)]
        assert encoder.join_all(parts) == encoder.piece(text)


def test_empty_and_repeated_rows(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(empty, vocabulary).collect() == []
    twice = spark.createDataFrame([(None, "a b " * 300)] * 2, "doc_id long, text string")
    assert [r.n_tokens for r in bpe.encode_texts(twice, vocabulary, leaf_chars=100).collect()] == [600, 600]


def test_refuses_a_tokenizer_that_keeps_white_space(vocabulary):
    with pytest.raises(ValueError):
        bpe.Encoder(open(os.path.join(os.path.dirname(vocabulary), "byte_bpe_50k.json")).read())
