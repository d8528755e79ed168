import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapkeep.llm import repeats
from snapkeep.llm.suffix_array import common_prefixes, suffix_array
from tests.llm.rows import ODD_TEXTS, collected, documents


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and (not k or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(d), bytes(b for b, g in zip(d, gone) if not g), runs))
    return out


def check(spark, texts, length=20):
    found = collected(repeats.remove_repeats(documents(spark, texts), length=length))
    got = [(found[k]["n_bytes"], bytes(found[k]["kept"]), found[k]["n_spans"]) for k in range(len(texts))]
    assert got == brute_force(texts, length)


def test_suffix_array_and_prefixes_against_sorting():
    draw = np.random.default_rng(3)
    for turn in range(400):
        text = draw.integers(0, draw.integers(1, 6), draw.integers(0, 70)).astype(np.uint8)
        if turn % 3 == 0:
            text = np.tile(text[:5], 12)
        data = text.tobytes()
        order = sorted(range(len(data)), key=lambda i: data[i:])
        assert suffix_array(text).tolist() == order
        if len(data) > 1:
            shared = common_prefixes(text, np.array(order), 16, stride=4)
            for a, b in zip(order, order[1:]):
                want = next((k for k in range(16) if data[a + k : a + k + 1] != data[b + k : b + k + 1] or max(a, b) + k >= len(data)), 16)
                assert shared[b] == want


def test_removes_every_byte_of_repeated_strings(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcé") for _ in range(draw.randint(1, 7)))
    passage = " ".join(word() for _ in range(12))
    texts = [" ".join(word() for _ in range(draw.randint(0, 60))) for _ in range(40)]
    texts = [t + passage + t[:30] if k % 3 == 0 else t for k, t in enumerate(texts)]
    texts += texts[:5] + ["ab" * 40, "x" * 19, "y" * 20, "y" * 20, "q" * 21] + ODD_TEXTS
    check(spark, texts)


def test_common_passage_between_many_contexts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 200)
    draw = random.Random(6)
    text = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage = text(60)
    mixed = [text(30) + passage + text(30) for _ in range(40)]
    runs = ["a" * draw.randint(20, 70) + text(9) + "ab" * draw.randint(10, 20) + text(9) for _ in range(20)]
    check(spark, mixed + mixed[:3] + runs)


def test_common_passage_is_split_without_a_row_for_each_string(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 10_000)
    draw = random.Random(7)
    text = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage = text(600)
    found = repeats.find_repeats(documents(spark, [text(300) + passage + text(300) for _ in range(300)])).collect()
    assert len(found) < 300 * 60
    covered = {k: set() for k in range(300)}
    for row in found:
        covered[row["key"]].update(range(row["first"], row["last"]))
    assert all(min(c) >= 300 - 8 and max(c) <= 700 + 8 and len(c) >= 401 for c in covered.values())


def test_texts_longer_than_a_block(spark):
    draw = random.Random(8)
    text = lambda n: "".join(draw.choices("abcdefgh é", k=n))
    passage, long = text(250), text(300_000)
    check(spark, [long[:1000] + passage + long[1000:] + passage, "x" + long[2000:2400], text(500)], length=200)


def test_empty_table_and_missing_ids(spark):
    assert repeats.remove_repeats(documents(spark, ["a"]).limit(0)).count() == 0
    docs = documents(spark, ["a" * 300, "b"]).withColumn("doc_id", F.expr("nullif(doc_id, 0)"))
    assert set(collected(repeats.remove_repeats(docs))) == {1}
