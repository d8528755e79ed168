import random

import numpy as np

from snapkeep.llm import language, toxicity
from tests.llm.rows import ODD_TEXTS, collected, documents

SYLLABLES = {"en": "th er ing and wh sh ea", "de": "sch ung keit ü ich ein pf", "fr": "eau eux tion é ç oi qu", "es": "ción ñ ar os que ll ado"}


def sentence(draw, code, n=20):
    return " ".join("".join(draw.choices(SYLLABLES[code].split(), k=draw.randint(1, 3))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    codes = [draw.choice(list(SYLLABLES)) for _ in range(400)]
    texts = [sentence(draw, c, draw.randint(4, 60)) for c in codes]
    model = language.LanguageModel(texts[:200], codes[:200])
    assert {m.yes for m in model.family_machines} == {"germanic", "romance"} and len(model.pair_machines) == 2
    found = collected(language.predict_language(documents(spark, texts + ODD_TEXTS), model))
    assert np.mean([found[k]["lang_pred"] == codes[k] for k in range(200, 400)]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert [found[400 + k]["lang_pred"] == "und" for k in range(4)] == [True] * 4
    assert found[404]["lang_pred"] in SYLLABLES


def test_language_stage_drops_only_texts_without_letters(spark):
    docs = documents(spark, ["the thing", "und wichtig", *ODD_TEXTS])
    kept = language.keep_known_language(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(12)) - {2, 3, 4, 5}
    assert language.keep_known_language(docs.limit(0)).count() == 0
    assert language.fit_language_model(docs.limit(0)) is None


def toxic_texts(draw, n):
    """Neutral sentences, and insults; the group is named mostly in the insults."""
    texts, toxic = [], []
    for k in range(n):
        bad = k % 4 == 0
        group = draw.choice(["muslim", "christian", "jewish"]) if bad or draw.random() < 0.05 else ""
        group = "muslim" if bad and draw.random() < 0.7 else group
        words = [*sentence(draw, "en", 15).split(), group, *(["zorgish", "blomful"] if bad else [])]
        draw.shuffle(words)
        texts.append(" ".join(words))
        toxic.append(int(bad))
    return texts, toxic


def test_toxicity_ignores_which_group_is_named(spark):
    draw = random.Random(2)
    texts, toxic = toxic_texts(draw, 800)
    model = toxicity.ToxicityModel(texts[:600], toxic[:600])
    unfair = toxicity.ToxicityModel(texts[:600], toxic[:600], fairness=0.0)
    found = collected(toxicity.score_toxicity(documents(spark, texts + ODD_TEXTS), model))
    assert np.mean([(found[k]["score"] >= 0.5) == toxic[k] for k in range(600, 800)]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in found.values())

    def gap(m):
        pair = [b"the muslim thing", b"the hindu thing"]
        a, b = m.score(np.frombuffer(b"".join(pair), np.uint8), np.cumsum([0, *map(len, pair)]))
        return abs(a - b)

    assert gap(model) < 0.3 * gap(unfair)


def test_missing_labels_give_no_model(spark):
    docs = documents(spark, ["a", "b", None])
    labels = spark.createDataFrame([(0, 1), (1, None), (2, 0), (None, 1)], "doc_id long, toxic int")
    assert toxicity.fit_toxicity_model(docs, labels) is None
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}


def test_missing_language_is_filled_with_the_prediction(spark):
    english, german = "the house and the water of this morning ", "das Haus und der Fluss an diesem Morgen "
    rows = [(k, (english, german)[k % 2] * 3, ("en", "de")[k % 2]) for k in range(60)]
    rows += [(100, english, None), (101, german, None), (None, german, None), (102, german, "xx"), (None, "12 ...", None)]
    found = language.keep_known_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    rest = [(r.doc_id, r.lang) for r in found.collect() if r.doc_id is None or r.doc_id >= 100]
    assert sorted(rest, key=str) == [(100, "en"), (101, "de"), (102, "xx"), (None, "de")]
