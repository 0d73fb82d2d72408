"""The operators applied to the ``documents`` table of a data folder.

Each function takes (spark, data_dir) and returns one row per document.  Those
that need a public vocabulary read it from the folder that the environment
variable ``TOKENIZER_DIR`` names, unless a file is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from trackmart.llm import (bpe, collocations, fingerprints, language, mixing, near_duplicates, passages, personal_data, quality,
                           sharding, token_counts, warc, words)
from trackmart.sources.inputs import read_input
from trackmart.sources.storage import new_run_dir


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each text, learned from four fifths of the documents by the checksum of doc_id."""
    docs = read_input(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out")
    return language.predict(docs, language.fit(docs.where(~held_out)), held_out)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for the plain rules, and whether each document passes them and is no outlier."""
    return quality.judge(read_input(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of each text, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(read_input(spark, data_dir, "documents"), tokenizer_file or _vocabulary("byte_bpe_50k.json"))


def encode_and_decode(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Number of token ids of each text, with digests of the ids and of the bytes they decode to."""
    ranks = ranks_file or _vocabulary("byte_bpe_50k.tiktoken")
    docs = bpe.round_trip(read_input(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return docs.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in each text."""
    return personal_data.report(read_input(spark, data_dir, "documents").select("doc_id", "text"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each text, those removed as repeats of earlier documents, and a digest of the rest."""
    kept = passages.remove_repeats(read_input(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each text and of an edited one, their likeness to it and its neighbour, and close ones for a sample."""
    return fingerprints.with_matches(fingerprints.compare_neighbours(read_input(spark, data_dir, "documents")))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, words.COUNT).select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it stands for it."""
    return near_duplicates.near_duplicates(read_input(spark, data_dir, "documents"))


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, of 40, and slot of each document."""
    return sharding.assign(read_input(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table as WARC files and list what they hold, each payload's size and digest taken anew."""
    warc.register(spark)
    folder = new_run_dir(spark, "archives")
    warc.page_records(read_input(spark, data_dir, "pages")).write.format("warc").mode("append").save(folder)
    page_id = lambda c: F.regexp_extract(c, "[^:]*$", 0).cast("long")
    return spark.read.format("warc").load(folder).select(
        page_id("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type",
        page_id("refers_to").alias("refers_to"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best collocations of each language."""
    return collocations.collocations(read_input(spark, data_dir, "documents"))
