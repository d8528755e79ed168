import hashlib

import pytest
import regex
from pyspark.sql import functions as F

from snapkeep.llm import fill_middle
from tests.llm.rows import ODD_TEXTS, collected, documents


def expected(doc_id, text):
    """The same rearrangement, character by character."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranges_and_restores_every_text(spark):
    edges = ["a<P>b", "<<S", "<S>", "<M", "P>S>M>", "<<<", "🙂\n"]
    texts = [*ODD_TEXTS, *edges, *(f"text {k} é\n" * (k % 7) + "<" for k in range(300))]
    moved = fill_middle.fill_in_middle(documents(spark, texts))
    found = collected(moved.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))))
    for k, text in enumerate(texts):
        row = found[k]
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == expected(k, text)
        assert row["back"] == (text or "")
    assert {r["form"] for r in found.values()} == {"plain", "psm", "spm"}


def test_cuts_fall_between_units(spark):
    texts = [" ".join(["word", "and", "sign"][: k % 4] * k) for k in range(60)] + ["  no word first"]
    moved = fill_middle.fill_in_middle(documents(spark, texts), unit=r"\S+\s*", plain_percent=0)
    for k, row in collected(moved).items():
        if row["form"] == "plain":
            assert texts[k] == row["output"] and (texts[k] == "" or texts[k][0] == " ") and row["n"] == 0
        else:
            assert row["n"] == len(texts[k].split())
            for cut in (row["prefix_chars"], row["prefix_chars"] + row["middle_chars"]):
                assert cut in (0, len(texts[k])) or texts[k][cut - 1].isspace() and not texts[k][cut].isspace()


def test_very_long_texts_are_matched_in_parts(monkeypatch):
    text = "ab c\n" * 250_000
    assert fill_middle.unit_ends()(text) == list(range(1, len(text) + 1))
    monkeypatch.setattr(fill_middle, "UNITS_AT_ONCE", 7)
    words = fill_middle.unit_ends(r"\w+\W*")
    assert words("one two, three " * 9) == [m.end() for m in regex.finditer(r"\w+\W*", "one two, three " * 9)]
    assert words("one two three " * 9 + "\n") is not None and words(" one two three" * 9) is None


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "some text"), (None, "some text"), (3, "abc"), (3, "abc")], "doc_id long, text string")
    found = [tuple(r) for r in fill_middle.fill_in_middle(rows).collect()]
    assert len(found) == 4 and len(set(found)) == 2
    assert fill_middle.fill_in_middle(rows.limit(0)).count() == 0


def test_refuses_markers_that_overlap(spark):
    for markers in (("<P>", "><", "<M>"), ("", "a", "b"), ("abc", "b", "x")):
        with pytest.raises(ValueError):
            fill_middle.fill_in_middle(documents(spark, ["a"]), markers=markers)
