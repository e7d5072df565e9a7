"""The text operators applied to the tables of a corpus folder.

Each function takes a session and the folder that holds ``documents``,
``labels``, ``pages`` and ``embeddings`` as Parquet.  The folder of public
tokenizer files comes from the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from claimflow.llm import byte_bpe, exact_dedup, id_files, language, line_dedup, packing, shingle_join, token_alignment, token_ids, toxicity, url_filter, vector_codes, vector_dedup, warc
from claimflow.sources.workspace import new_folder

#: The hosts and paths that are decided by hand.
URL_RULES = [
    url_filter.Rule("org/", "allow"),
    url_filter.Rule("example.org/es/", "block"),
    url_filter.Rule("example.org/en/1", "block"),
    url_filter.Rule("com/fr/", "allow"),
    url_filter.Rule("com/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@F.pandas_udf(LongType())
def _crc32(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for ids in batches:
        yield pd.Series([token_ids.crc32(np.frombuffer(x, "<u4")) for x in ids], dtype="int64")


def _id_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def _fold(key: str, folds: int) -> Column:
    """The rows of a table dealt into ``folds`` parts by their key."""
    return F.crc32(F.col(key).cast("string")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from the labels of four fifths of the documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    model = toxicity.learn(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents, and whether it is clear."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 3) == 1
    dictionaries = language.learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", language.decided(F.col("found")).alias("clear"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and the digest of what they decode to."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.round_trip(docs, _tokenizer("byte_bpe_multi_50k.tiktoken"))
    return coded.select(
        "doc_id", _id_count(F.col("token_ids")).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place and ids, read back from the Huffman-coded files that hold the corpus."""
    folder = new_folder(spark, "id-files")
    id_files.write(_table(spark, tables_dir, "documents"), folder, _tokenizer("byte_bpe_50k.json"))
    return id_files.read(spark, folder).select("doc_id", "start", _id_count(F.col("ids")).alias("n_tokens"), _crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document each one is equal to, apart from white space, and which of them stays."""
    return exact_dedup.groups(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1024 ids."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", _id_count(F.col("ids")).alias("length"), _crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return line_dedup.delete_repeated_lines(_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule, if any."""
    return url_filter.judge(_table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly parallel embeddings with the same label, and the one of each that stays."""
    return vector_dedup.links(_table(spark, tables_dir, "embeddings"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.components(_table(spark, tables_dir, "documents"), words=3, percent=90)


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding as sixteen codes of a byte, in hexadecimal, with its error and that of all embeddings with its label."""
    codes, books = vector_codes.compress(_table(spark, tables_dir, "embeddings"))
    code = F.lower(F.hex("code")).alias("code")
    return codes.select("vec_id", code, "error", F.col("group_error").alias("label_error"), F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def token_translations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common the links between their ids are in all."""
    return token_alignment.translations(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page as it lies in WARC archives: whole, or as a reference to the page that holds the same content."""
    folder = new_folder(spark, "archives")
    warc.write_pages(_table(spark, tables_dir, "pages"), folder)
    records = warc.read_payloads(spark, folder)

    def page(record: str) -> Column:
        return F.regexp_extract(record, "^page:(.*)$", 1).try_cast("bigint")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to")
    )
