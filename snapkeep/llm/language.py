"""Predict a text's language: first its family, then the language within it.

Texts are described by how often each hashed pair and triple of letters occurs.
Linear support vector machines tell each family from the others; within a
family, one machine for every two languages decides by vote. They are fitted on
a bounded sample of labelled texts and scored over whole texts on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.arrow_text import text_blocks
from snapkeep.llm.linear import largest_eigenvalue, minimise
from snapkeep.tables import read

UNKNOWN = "und"
#: About so many labelled texts of each language are used for fitting.
SAMPLE_TEXTS = 500
DIMENSIONS = 4096
#: Language codes by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indic": ["hi", "bn", "mr", "ur", "pa", "gu"],
    "semitic": ["ar", "he", "mt", "am"],
}

_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def letter_groups(data: np.ndarray) -> np.ndarray:
    """Two rows of features for each byte: of the pair and the triple of letters that start there."""
    x = np.concatenate([_LETTER[data], np.full(2, 32, np.uint32)])
    pair = x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA6B)
    triple = (pair ^ (x[2:] * np.uint32(0xC2B2AE35))) * np.uint32(0x27D4EB2F)
    return np.stack([pair * np.uint32(0x165667B1), triple]) >> np.uint32(32 - 12)


@dataclass
class Machine:
    """Weights by feature and an offset: positive for ``yes``, negative for ``no``."""

    yes: str
    no: str | None
    weights: np.ndarray
    offset: float


def fit_machine(x: np.ndarray, positive: np.ndarray, yes: str, no: str | None = None, penalty: float = 1e-3) -> Machine:
    """A linear support vector machine with squared hinge loss; both classes weigh alike."""
    spread = np.sqrt(x.mean(axis=0) + 1e-6, dtype=np.float32)
    scaled = np.hstack([x / spread, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    scaled *= np.sqrt(share, dtype=np.float32)[:, None]
    margin = lambda w: np.sqrt(share) - y * (scaled @ w.astype(np.float32))
    slope = lambda w: penalty * w - scaled.T @ (y * np.maximum(0, margin(w))).astype(np.float32)
    w = minimise(slope, scaled.shape[1], penalty + largest_eigenvalue(scaled))
    return Machine(yes, no, (w[:-1] / spread).astype(np.float32), float(w[-1]))


class LanguageModel:
    """Machines for families and, within each, for every two languages."""

    def __init__(self, texts: list[str], languages: list[str], families: dict[str, list[str]] = FAMILIES):
        family_of = {code: family for family, codes in families.items() for code in codes}
        self.members: dict[str, list[str]] = {}
        for code in sorted(set(languages)):
            self.members.setdefault(family_of.get(code, code), []).append(code)
        rows, of = [], []
        for text, code in zip(texts, languages):
            data = np.frombuffer(text.encode(), np.uint8)
            middle = max(0, len(data) // 2 - 30)
            for part in (data, data[middle : middle + 60]):  # a short passage too, for short texts
                rows.append(np.bincount(letter_groups(part).ravel(), minlength=DIMENSIONS).astype(np.float32) / (2 * max(1, len(part))))
                of.append(code)
        x, of = np.array(rows), np.array(of)
        home = np.array([family_of.get(c, c) for c in of])
        self.family_machines = [fit_machine(x, home == f, f) for f in self.members] if len(self.members) > 1 else []
        self.pair_machines = []
        for codes in self.members.values():
            for a, b in combinations(codes, 2):
                own = (of == a) | (of == b)
                self.pair_machines.append(fit_machine(x[own], of[own] == a, a, b))

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text of a block."""
        features = letter_groups(data)
        length = np.maximum(1, np.diff(bounds))

        def chance(m: Machine) -> np.ndarray:
            each = m.weights[features[0]].astype(np.float64) + m.weights[features[1]]
            total = np.concatenate([[0.0], np.cumsum(each)])
            margin = (total[bounds[1:]] - total[bounds[:-1]]) / (2 * length) + m.offset
            return 1 / (1 + np.exp(-np.clip(3 * margin, -30, 30)))

        families = list(self.members)
        if self.family_machines:
            by_family = np.stack([chance(m) for m in self.family_machines], axis=1)
            by_family /= by_family.sum(axis=1, keepdims=True)
        else:
            by_family = np.ones((len(length), 1))
        best = by_family.argmax(axis=1)
        duels = {(m.yes, m.no): chance(m) for m in self.pair_machines}
        languages, score = np.empty(len(length), object), by_family.max(axis=1)
        for k, family in enumerate(families):
            codes, rows = self.members[family], np.flatnonzero(best == k)
            if not len(rows):
                continue
            wins = np.ones((len(rows), len(codes)))
            if len(codes) > 1:
                votes = np.zeros_like(wins)
                for (a, b), p in duels.items():
                    if a in codes:
                        i, j, p = codes.index(a), codes.index(b), p[rows]
                        # The vote decides; the summed chances break ties.
                        votes[:, i] += (p >= 0.5) + p / 1000
                        votes[:, j] += (p < 0.5) + (1 - p) / 1000
                        wins[:, i] = np.minimum(wins[:, i], p)
                        wins[:, j] = np.minimum(wins[:, j], 1 - p)
                winner = votes.argmax(axis=1)
            else:
                winner = np.zeros(len(rows), int)
            languages[rows] = np.array(codes, object)[winner]
            score[rows] *= wins[np.arange(len(rows)), winner]
        return languages.tolist(), score


def has_letter(text: Column) -> Column:
    """False for NULL."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", sample: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Fit on about ``sample`` texts of each language, chosen by a hash of their id.

    Rows whose text or language is NULL, or whose text has no letter, teach nothing;
    None when no row is left.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & has_letter(F.col(text)))
    share = {r[0]: min(1.0, sample / r[1]) for r in rows.groupBy(lang).count().collect()}  # one row for each language
    if not share:
        return None
    limits = F.create_map(*(F.lit(x) for item in share.items() for x in item))
    drawn = F.pmod(F.xxhash64(F.lit("language"), doc_id), F.lit(1_000_003)) < limits[F.col(lang)] * 1_000_003
    chosen = rows.filter(drawn).select(text, lang).toArrow()
    return LanguageModel(chosen.column(0).to_pylist(), chosen.column(1).to_pylist())


def predict_language(documents: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its whole text alone.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text
    without a model. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch, data, bounds in text_blocks(batches, "text"):
            languages, score = shared.value.predict(data, bounds)
            known = batch.column("known").to_numpy(zero_copy_only=False)
            languages = [code if k else UNKNOWN for code, k in zip(languages, known)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(languages, pa.string()), pa.array(np.where(known, score, 0.0))],
                names=["key", "lang_pred", "score"],
            )

    key = F.col(doc_id).cast("long").alias("key")
    if model is None:
        return documents.select(key.alias(doc_id), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    source = documents.select(key, F.col(text).cast("string").alias("text"), has_letter(F.col(text)).alias("known"))
    return source.mapInArrow(predict, "key long, lang_pred string, score double").withColumnRenamed("key", doc_id)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that models of language never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def keep_known_language(documents: DataFrame) -> DataFrame:
    """The documents that have a letter, with all columns; a NULL ``lang`` becomes the predicted one.

    The model learns from the documents' own ``text`` and ``lang``. Where no language is
    labelled, ``lang`` stays NULL. Rows are judged one by one, with or without an id.
    """
    kept = documents.filter(has_letter(F.col("text")))
    model = fit_language_model(documents.filter(~held_out()))
    if model is None:
        return kept
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def predicted(texts: pa.Array) -> pa.Array:
        blocks = text_blocks([pa.RecordBatch.from_arrays([texts], names=["text"])], "text")
        return pa.array([code for _, data, bounds in blocks for code in shared.value.predict(data, bounds)[0]], pa.string())

    return kept.withColumn("lang", F.coalesce("lang", predicted("text")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    documents = read(spark, folder, "documents")
    model = fit_language_model(documents.filter(~held_out()))
    return predict_language(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
