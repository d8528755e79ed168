import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from snapkeep.llm import bpe, token_store
from snapkeep.llm.piece_cache import SPLIT_PATTERN
from tests.llm.rows import ODD_TEXTS, collected, documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, bpe.RANK_FILE)


def many_texts():
    draw = random.Random(1)
    parts = ["the", " ", "  ", "\n", "\t", "é", "ß", "'s", "'ll", "12", ".", "!!", "日本", "aaaa", "tion", " ", "🙂", "Wörter", "<|endoftext|>"]
    mixed = ["a \u00a0 \u00a0 b", *("".join(draw.choices(["a", ".", " ", " ", "\u00a0", "\n"], k=20)) for _ in range(200))]
    return [*ODD_TEXTS, *mixed, *("".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(600))]


def test_merge_replay_equals_the_library(spark):
    texts = many_texts()
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    found = collected(bpe.encode_texts(documents(spark, texts), RANKS))
    for k, text in enumerate(texts):
        assert np.frombuffer(found[k]["ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[k]["decoded"]).decode() == (text or "")


def test_merges_that_open_a_lower_rank():
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"bc", b"ab", b"cab", b"abab", b"ca", b"aa", b"aaa", b"aaaa"]
    ranks = {t: k for k, t in enumerate(tokens)}
    library = tiktoken.Encoding("own", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(2)
    words = ["".join(draw.choices("abc", k=draw.randint(1, 14))) for _ in range(3000)]
    got = bpe.MergeReplay(ranks).encode_words([w.encode() for w in words])
    assert got == [library.encode_ordinary(w) for w in words]


def test_packed_words_return_the_ids():
    draw = np.random.default_rng(4)
    for bits in (0, 1, 3, 7, 16, 31, 32):
        for n in (0, 1, 2, 59, 240, 1000):
            ids = draw.integers(0, 2**bits, n)
            ids[draw.random(n) < 0.3] = 0
            words = token_store.pack(ids)
            assert token_store.unpack(words).tolist() == ids.tolist()
            assert len(words) <= max(1, n)
    assert len(token_store.pack(np.zeros(480))) == 2


def test_token_files_round_trip(spark, tmp_path):
    texts = many_texts()
    vocabulary = os.path.join(FOLDER, token_store.VOCABULARY_FILE)
    token_store.write_token_files(documents(spark, texts), vocabulary, str(tmp_path / "ids"))
    found = collected(token_store.read_token_files(spark, str(tmp_path / "ids")))
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    tokenizer.encode_special_tokens = True
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[k]["start"], np.frombuffer(found[k]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_empty_tables(spark, tmp_path):
    none = documents(spark, ["a"]).limit(0)
    assert bpe.encode_texts(none, RANKS).count() == 0
    token_store.write_token_files(none, os.path.join(FOLDER, token_store.VOCABULARY_FILE), str(tmp_path / "ids"))
    assert token_store.read_token_files(spark, str(tmp_path / "ids")).count() == 0
