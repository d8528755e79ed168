"""Turn raw documents into token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder), where ``folder`` holds the other tables, and
returns a DataFrame that is written and read again as the next stage's ``docs``.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from snapkeep.llm import bpe, decontamination, language, near_copies, pseudonyms
from snapkeep.llm.components import stored
from snapkeep.tables import read


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that have letters, and predict the language where none is given."""
    return language.keep_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat the benchmark's texts."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.pseudonymise(docs, pseudonyms.run_key(spark))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, with their count and digests."""
    encoded = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    return bpe.token_digests(encoded, "ids")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each one's result is stored."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
