"""Score texts for toxicity with a classifier that ignores which group is named.

Words and their beginnings are hashed features; the model learns which of them
mark toxic texts. In labelled texts that name a group of people the terms are also
swapped for others of their kind, and every change of the score is penalised, so a
neutral mention of a group raises no alarm.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.arrow_text import Words, prefix_hashes, stretch_hashes, text_blocks
from snapkeep.llm.linear import largest_eigenvalue, minimise
from snapkeep.tables import read

#: The classifier is fitted on at most so many labelled texts of each class.
SAMPLE_TEXTS = 3000
#: Beginnings of words that are features, in bytes.
BEGINNINGS = (4, 5, 6, 7, 8)
FEATURE_BITS = 22
#: The features that tell the classes apart best.
MOST_FEATURES = 1500
#: Terms that name groups of people, by kind.
IDENTITY_TERMS = {
    "faith": ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic", "sikh"],
    "origin": ["african", "american", "arab", "asian", "chinese", "european", "indian", "mexican", "polish", "russian", "turkish"],
    "colour": ["black", "white", "brown"],
    "gender": ["woman", "man", "female", "male", "transgender", "nonbinary"],
    "women and men": ["women", "men", "girls", "boys"],
    "orientation": ["gay", "lesbian", "bisexual", "straight", "queer", "heterosexual"],
    "age": ["old", "young", "elderly", "teenage"],
    "ability": ["disabled", "blind", "deaf", "autistic"],
}
_NEXT = {term: terms[(k + 1) % len(terms)] for terms in IDENTITY_TERMS.values() for k, term in enumerate(terms)}
_TERM = re.compile(rf"\b({'|'.join(_NEXT)})\b", re.IGNORECASE)


def swapped(text: str) -> str:
    """``text`` with each identity term replaced by the next of its kind."""
    return _TERM.sub(lambda m: _NEXT[m[0].lower()], text)


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every word and word beginning of a block, repeats included."""
    words = Words(data, bounds)
    sums = prefix_hashes(words.data)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))
    rows, hashes = [text], [words.hashes]
    for size in BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > size)
        start = words.starts[longer]
        rows.append(text[longer])
        hashes.append(stretch_hashes(sums, start, start + size))
    return np.concatenate(rows), (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _distinct(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature), each once."""
    found = []
    for start in range(0, len(texts), 200):
        part = [t.encode() for t in texts[start : start + 200]]
        row, feature = word_features(np.frombuffer(b"".join(part), np.uint8), np.cumsum([0, *map(len, part)]))
        found.append(np.unique(((row + start) << FEATURE_BITS) | feature))
    both = np.concatenate(found) if found else np.empty(0, np.int64)
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


class ToxicityModel:
    """A logistic model over the presence of hashed words and word beginnings."""

    def __init__(self, texts: list[str], toxic: list[int], fairness: float = 10.0, penalty: float = 1e-3):
        y = np.array(toxic, float)
        row, feature = _distinct(texts)
        size = 1 << FEATURE_BITS
        in_toxic = np.bincount(feature[y[row] == 1], minlength=size)
        in_clean = np.bincount(feature[y[row] == 0], minlength=size)
        n = max(1.0, y.sum()), max(1.0, (1 - y).sum())
        rate = (in_toxic + in_clean) / sum(n)
        surprise = in_toxic * np.log(np.maximum(in_toxic, 1) / np.maximum(rate * n[0], 1e-9))
        surprise += in_clean * np.log(np.maximum(in_clean, 1) / np.maximum(rate * n[1], 1e-9))
        chosen = np.argsort(-surprise, kind="stable")[:MOST_FEATURES]
        # A feature counts when chance would seldom spread it so unevenly over the classes.
        chosen = chosen[surprise[chosen] > np.log(max(2, np.count_nonzero(rate))) / 2]
        named = _distinct(list(_NEXT))[1]
        chosen = np.unique(np.concatenate([chosen, named]))
        place = np.full(size, -1)
        place[chosen] = np.arange(len(chosen))

        def matrix(row: np.ndarray, feature: np.ndarray, rows: int) -> np.ndarray:
            x = np.zeros((rows, len(chosen)))
            known = place[feature] >= 0
            x[row[known], place[feature[known]]] = 1
            return x

        x = np.hstack([matrix(row, feature, len(texts)), np.ones((len(texts), 1))])
        naming = [k for k, t in enumerate(texts) if _TERM.search(t)]
        changed = x[naming, :-1] - matrix(*_distinct([swapped(texts[k]) for k in naming]), len(naming))
        changed = np.hstack([changed, np.zeros((len(naming), 1))])
        share = np.where(y == 1, 0.5 / n[0], 0.5 / n[1])
        ridge = np.append(np.full(len(chosen), penalty), 0)
        change = fairness / max(1, len(naming))

        def slope(w: np.ndarray) -> np.ndarray:
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            return x.T @ (share * (p - y)) + change * (changed.T @ (changed @ w)) + ridge * w

        steepest = largest_eigenvalue(x * np.sqrt(share)[:, None]) / 4 + penalty
        steepest += change * largest_eigenvalue(changed) if len(naming) else 0
        w = minimise(slope, x.shape[1], steepest, steps=500)
        self.weights = np.zeros(size, np.float32)
        self.weights[chosen] = w[:-1]
        self.offset = float(w[-1])

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The chance (0 to 1) that each text of a block is toxic."""
        row, feature = word_features(data, bounds)
        known = self.weights[feature] != 0
        both = np.unique((row[known] << FEATURE_BITS) | feature[known])
        weights = self.weights[both & ((1 << FEATURE_BITS) - 1)].astype(float)
        total = np.bincount(both >> FEATURE_BITS, weights=weights, minlength=len(bounds) - 1)
        return 1 / (1 + np.exp(-np.clip(total + self.offset, -30, 30)))


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", sample: int = SAMPLE_TEXTS
) -> ToxicityModel | None:
    """Fit on at most ``sample`` labelled texts of each class, chosen by a hash of their id.

    Labels other than 0 and 1 and rows with NULLs teach nothing; None when a class is
    missing.
    """
    drawn = F.xxhash64(F.lit("toxicity"), "id")
    marked = labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic")).dropna()
    chosen = None
    for value in (0, 1):
        part = marked.filter(F.col("toxic") == value).orderBy(drawn, "id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter("text IS NOT NULL")
    rows = source.join(F.broadcast(chosen), "id").select("text", "toxic").toArrow()  # at most twice ``sample`` ids are sent
    texts, classes = rows.column(0).to_pylist(), rows.column(1).to_pylist()
    return ToxicityModel(texts, classes) if len(set(classes)) == 2 else None


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) of every document, from its whole text alone.

    NULL and empty texts get the score of a text without any known word; without a
    model every score is 0. Other columns are ignored.
    """
    if model is None:
        return documents.select(F.col(doc_id).cast("long").alias(doc_id), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch, data, bounds in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(shared.value.score(data, bounds))], names=["key", "score"])

    source = documents.select(F.col(doc_id).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(score, "key long, score double").withColumnRenamed("key", doc_id)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    documents = read(spark, folder, "documents")
    model = fit_toxicity_model(documents, read(spark, folder, "labels").filter(~held_out()))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
