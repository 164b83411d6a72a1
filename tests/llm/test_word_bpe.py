"""The streaming word encoder against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import queries, word_bpe

#: Invented texts: null, empty, blank, tiny, repeated, long, non-Latin, and strings of special tokens.
TEXTS = [None, "", " \n\t", "a", "One  TWO", "One  TWO", "ab" * 5000, "it's 12345!?", "ΑΣ ΟΔΥΣΣΕΎΣ İI",
         "é é 🙂 日本語 \x1cfoo\x85bar　baz", "<|endoftext|>ends<|startoftext|>", "word " * 3000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def spec(path):
    with open(path, encoding="utf-8") as text:
        return text.read()


def test_whole_texts_match_the_library(spark, path, spec):
    known = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, decoded string")
    rows = word_bpe.encode_texts(docs, spec, spelled=True).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for row in rows:
        ids = known.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, word_bpe.ID_TYPE).tolist() == ids
        assert row.decoded == known.decode(ids, skip_special_tokens=False)
    plain = word_bpe.encode_texts(docs, spec)
    assert plain.where("decoded != 'mine'").count() == 0
    assert word_bpe.encode_texts(docs.limit(0), spec).count() == 0


def test_decoding_gives_back_the_words(spark, spec):
    docs = spark.createDataFrame([(1, "Größe 日本 🙂 x"), (2, None)], "doc_id long, text string")
    rows = word_bpe.decode_ids(word_bpe.encode_texts(docs, spec), spec).collect()
    assert {r.doc_id: r.decoded for r in rows} == {1: "größe 日本 🙂 x", 2: ""}


def test_parts_of_a_word_give_the_tokens_of_the_whole_and_little_is_held(spec):
    machine = word_bpe.WordEncoder(spec).transducer
    draw = random.Random(4)
    for letters in ("ab", "theinga", "-=", "xyzé"):
        word = "".join(draw.choices(letters, k=5_000)).encode()
        found, at = [], 0
        while at < len(word):
            step = draw.randint(1, 900)
            found += machine.feed(word[at:at + step])
            at += step
            assert len(machine.held) <= 3 * (machine.lookahead + 1)
        found += machine.finish()
        assert found == machine.merge([*[machine.inner[b] for b in word[:-1]], machine.last[word[-1]]])


def test_lookahead_follows_chains_of_merges():
    # "ab" can lose its "a" to the left side of a later pair only through merges over its edge.
    assert word_bpe.lookahead([]) == 0
    assert word_bpe.lookahead([("a", "b")]) == 1
    assert word_bpe.lookahead([("a", "b"), ("c", "ab")]) == 2


def test_digests_are_those_of_ids_and_text(spark, path, tmp_path):
    spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    known = Tokenizer.from_file(path)
    for row in queries.word_token_digests(spark, str(tmp_path)).collect():
        ids = known.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        text = known.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
