"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents for the next one; the last
returns packed pieces. ``run`` writes each stage's result as Parquet under ``spark.checkpoint.dir``,
so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfeat.llm import language, mixing, near_duplicates, packing, personal_data
from payfeat.sources.tables import read_table, work_root


def _sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as its texts now are."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without any letter and sets ``lang`` to the predicted language."""
    return language.documents_in_known_languages(docs, language.train_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles are at least 80% similar."""
    return near_duplicates.keep_one_of_each_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets."""
    return _sized(personal_data.redacted_documents(docs, personal_data.fit_field(docs)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes every source up to its target, repeating small ones, in shuffled order."""
    return _sized(mixing.mixed_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2,048 tokens, under the vocabulary in ``TOKENIZER_DIR``."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = read_table(spark, f"{folder}/{name}")
    return docs
