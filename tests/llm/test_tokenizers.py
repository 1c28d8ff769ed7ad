"""Encoders against the libraries that their vocabulary files are made for. All texts are made up."""

import json
import os
import random

import numpy as np
import pytest

from hourlypanel.llm import piece_cache
from hourlypanel.llm.piece_cache import WordTokenizer, read_tokenizer
from hourlypanel.llm.sentence_pieces import PieceBpe, encode_pieces_round_trip

CHARACTERS = list("abcXYZ   \n\t\r'|<>.,!?019(){}=*/#-_éÉßñÑ×÷²ª▁\xa0\x85—日本́̌İſK\x1c\x00Σσ😀") + [
    "  ", "    ", "'s", "'S", "<|endoftext|>", "<|EndOfText|>", "</s>", "<0x41>", "J̌", "don't ", "the ", " \r\n", "\U0010ffff"]
own = random.Random(11)
TEXTS = ["".join(own.choice(CHARACTERS) for _ in range(own.randrange(50))) for _ in range(6000)] + [
    "", " " * 70, "a" * 5000, "".join(own.choice("aeinrst ") for _ in range(60_000))]


def encode_all(coder, texts):
    found = []
    for k in range(0, len(texts), 200):
        ids, sizes = coder.encode([t.encode() for t in texts[k:k + 200]])
        found += [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
    return found


@pytest.fixture
def small_cache(monkeypatch):
    monkeypatch.setattr(piece_cache, "CACHE_CHARACTERS", 2000)  # so that pieces are dropped and met again


def test_word_ids_equal_the_library(small_cache):
    from tokenizers import Tokenizer
    spec = read_tokenizer("word_bpe_49k.json")
    want = [e.ids for e in Tokenizer.from_str(spec).encode_batch(TEXTS, add_special_tokens=False)]
    coder = WordTokenizer(spec)
    assert coder.can_cut and encode_all(coder, TEXTS) == want


def test_a_tokenizer_that_minds_case_gets_whole_texts():
    from tokenizers import Tokenizer
    settings = json.loads(read_tokenizer("word_bpe_49k.json"))
    settings["normalizer"] = None
    spec = json.dumps(settings)
    coder = WordTokenizer(spec)
    assert not coder.can_cut
    assert encode_all(coder, TEXTS[:400]) == [e.ids for e in Tokenizer.from_str(spec).encode_batch(TEXTS[:400], add_special_tokens=False)]


def model_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_sentence_pieces_equal_the_library(small_cache):
    from sentencepiece import SentencePieceProcessor
    library, coder = SentencePieceProcessor(model_proto=model_file()), PieceBpe(model_file())
    want = library.encode(TEXTS, num_threads=1)
    assert encode_all(coder, TEXTS) == want
    ids, sizes = coder.encode([t.encode() for t in TEXTS])
    assert coder.decode(ids, sizes) == library.decode(want)


def test_sentence_pieces_of_a_table(spark):
    rows = [(None, None, ""), (1, "", ""), (2, "a b", ""), (2, "a b", ""), (3, TEXTS[-1], "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = encode_pieces_round_trip(df).collect()
    assert sorted((str(r.doc_id), r.decoded) for r in got) == sorted((str(i), t or "") for i, t, _ in rows)
    assert {len(r.ids) for r in got if r.doc_id != 3} == {0, 2}
    assert encode_pieces_round_trip(df.limit(0)).count() == 0
