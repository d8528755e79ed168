"""Small document tables with awkward rows."""


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, bytes string"


def documents(spark, texts):
    """One document for each text, numbered from 0, with columns whose names operators use inside."""
    rows = [(k, t, "en", "src", None, "clash", "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def collected(df, key="doc_id"):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


#: No text, no word, marks only, blanks, characters of two to four bytes, a zero byte, a very long word.
ODD_TEXTS = [None, "", "...!?", "  \n\t  ", "é", "日本語 テキスト 🙂🙂 x", "a\x00b", "z" * 5000, "  two  blanks   here ", "It's 12,5 o'clock\r\n\r\n next"]
