import random

import numpy as np
import pyarrow as pa

from snapkeep.llm import near_copies
from tests.llm.rows import ODD_TEXTS, collected, documents


def make_text(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))


def edited(draw, text, share):
    words = text.split()
    for k in draw.sample(range(len(words)), int(share * len(words))):
        words[k] = "changed" + str(draw.random())
    return " ".join(words)


def brute_force(texts, weights):
    """Components over all pairs of similar texts."""
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if texts[a] and texts[b] and near_copies.similarity(texts[a], texts[b], weights) >= near_copies.THRESHOLD:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(9)
    texts = [make_text(draw, draw.randint(8, 200)) for _ in range(25)]
    hot = make_text(draw, 300)
    texts += [edited(draw, hot, 0.01) for _ in range(25)]
    texts += [edited(draw, texts[k], 0.015) for k in range(10)] + [edited(draw, texts[k], 0.3) for k in range(10)]
    texts += [texts[3], texts[3].upper(), "one", "one", "One!", "two words"] + ODD_TEXTS
    docs = documents(spark, texts)
    found = collected(near_copies.group_near_copies(docs))
    assert [found[k]["class_id"] for k in range(len(texts))] == brute_force(texts, near_copies.word_weights(docs))
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r["class_id"] for r in found.values()}


def test_groups_that_share_a_bucket_meet_again():
    """Two similar texts behind a dissimilar one with a smaller id."""
    draw = random.Random(3)
    text = make_text(draw, 80)
    texts = [make_text(draw, 80), text, text + " more"]
    rows = [{"rep": k, "component": k, "codes": bytes(60), "text": t, "left": side} for side in (True, False) for k, t in enumerate(texts)]
    weights = type("Shared", (), {"value": np.ones(1 << near_copies.WORD_BITS, np.float32)})
    found = near_copies._between_groups(weights, 0.8)(pa.Table.from_pylist(rows)).to_pylist()
    assert {(r["a"], r["b"]) for r in found} == {(1, 1), (2, 1)}


def test_samples_agree_as_often_as_sets_do():
    draw = np.random.default_rng(1)
    hashes = draw.integers(0, 2**63, 3000, dtype=np.uint64)
    both = np.concatenate([hashes[:2000], hashes[1000:]])
    order = np.concatenate([np.argsort(both[:2000]), 2000 + np.argsort(both[2000:])])
    samples = near_copies.draw_samples(both[order], np.ones(4000, np.float32), np.array([0, 2000]))
    assert 0.15 < (samples[0] == samples[1]).mean() < 0.52  # a third of the union is shared


def test_empty_table(spark):
    assert near_copies.group_near_copies(documents(spark, ["a"]).limit(0)).count() == 0
