"""One job per corpus operator, from a folder of Parquet tables to its full result.

Every job takes ``(spark, data_dir)`` and reads whole tables: ``documents`` (doc_id, text, lang,
source) or ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfeat.llm import embedding_dedup, language, language_model, licenses, mixing, near_duplicates, packing
from payfeat.llm import personal_data, phrases, pieces, repeated_text, top_k, vector_codes
from payfeat.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/documents.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/embeddings.parquet")


def in_fold(folds: int, fold: int):
    """Whether a document falls into a fold, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, grouped, one kept per group."""
    return embedding_dedup.near_duplicate_vectors(embeddings(spark, data_dir), threshold=0.98)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements per document, to decide what may be used."""
    return licenses.license_statements(documents(spark, data_dir))


def highest_scoring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, by exact integer inner product, of every twentieth vector id."""
    return top_k.highest_products(embeddings(spark, data_dir), F.col("vec_id") % 20 == 0, k=20, scale=64)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language per document; a fifth of the documents is held out from training."""
    docs = documents(spark, data_dir)
    model = language.train_language_model(docs.where(~in_fold(5, 0)))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", in_fold(5, 0).alias("held_out"), "lang_pred", "score")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of three-word shingles are at least 90% similar, grouped."""
    return near_duplicates.similar_documents(documents(spark, data_dir), width=3, percent=90)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document enters a training mix with weighted sources."""
    return mixing.mix_sources(documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of the pattern spans, and all spans."""
    docs = documents(spark, data_dir)
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs))
    base = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability per document under a bigram model; a seventh of the documents is held out."""
    docs = documents(spark, data_dir)
    found = language_model.score_texts(docs, language_model.train_language_model(docs.where(~in_fold(7, 2))))
    return found.withColumn("held_out", in_fold(7, 2))


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 400 or more that occur twice."""
    found = repeated_text.without_repeats(documents(spark, data_dir), length=400)
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2,048 tokens, under the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack_documents(documents(spark, data_dir), vocabulary, length=2048)
    return found.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases per language whose words attract each other most."""
    return phrases.phrase_collocations(documents(spark, data_dir))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code per vector, and how much it loses."""
    return vector_codes.vector_codes(embeddings(spark, data_dir))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each text's ids under a byte-pair vocabulary, and of the text read back from them."""
    found = pieces.encode_and_decode(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
