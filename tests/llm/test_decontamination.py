import random
import re

from snapkeep.llm import decontamination
from tests.llm.rows import ODD_TEXTS, collected, documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, size=13):
    w, hit, found = words(text), set(), set()
    for item, passage in items:
        p = words(passage)
        n = min(size, len(p))
        for a in range(len(p) - n + 1 if n else 0):
            for b in range(len(w) - n + 1):
                if w[b : b + n] == p[a : a + n]:
                    hit.update(range(b, b + n))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


def tables(spark):
    draw = random.Random(4)
    text = lambda n: " ".join(draw.choice(["Über", "the", "CAT", "sat", "x1", "on", "日本"]) + draw.choice([" ", ",", "\n"]) for _ in range(n))
    items = [(1, text(30)), (2, text(13)), (10, "Short item"), (3, ""), (4, None), (5, "..."), (6, text(14)), (None, "no id here")]
    items.append((7, items[0][1]))
    passage = lambda k: items[k][1]
    texts = [text(80), passage(0), "a b " + passage(1).lower() + " c", "short, ITEM!", text(400) + passage(6), "shortitem", *ODD_TEXTS]
    benchmark = spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id long, text string, doc_id string")
    return texts, [x for x in items if x[0] is not None], benchmark


def test_hits_equal_those_of_every_window(spark):
    texts, items, benchmark = tables(spark)
    for slice_bytes in (decontamination.SLICE_BYTES, 100):
        hits = decontamination.find_benchmark_text(documents(spark, texts), benchmark, slice_bytes=slice_bytes)
        found = collected(hits.withColumn("n_hit", decontamination.covered_words()))
        for k, text in enumerate(texts):
            assert (found[k]["n_words"], found[k]["n_hit"], found[k]["items"]) == brute_force(text, items)


def test_contaminated_documents_go_and_passages_are_cut(spark):
    texts, items, benchmark = tables(spark)
    docs = documents(spark, texts)
    bad = {k for k, t in enumerate(texts) for n, hit, _ in [brute_force(t, items)] if hit and 20 * hit >= n}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - bad
    cut = collected(decontamination.cut_benchmark_passages(docs, benchmark))
    assert cut[3]["text"] == "!" and cut[0]["text"] == texts[0] and cut[6]["text"] is None


def test_empty_tables(spark):
    texts, _, benchmark = tables(spark)
    assert decontamination.drop_contaminated(documents(spark, texts), benchmark.limit(0)).count() == len(texts)
    assert decontamination.find_benchmark_text(documents(spark, texts).limit(0), benchmark).count() == 0


def test_rows_with_equal_or_missing_ids_are_judged_apart(spark):
    texts, _, benchmark = tables(spark)
    docs = documents(spark, [texts[1], "clean words", texts[1], texts[0]]).selectExpr("if(doc_id < 2, 7L, NULL) AS doc_id", "text")
    for slice_bytes in (decontamination.SLICE_BYTES, 100):
        hits = decontamination.find_benchmark_text(docs, benchmark, slice_bytes=slice_bytes)
        rows = hits.select("doc_id", "n_words", (decontamination.covered_words() > 0).alias("hit")).collect()
        assert sorted(map(str, map(tuple, rows))) == ["(7, 2, False)", "(7, 30, True)", "(None, 30, True)", "(None, 80, False)"]
