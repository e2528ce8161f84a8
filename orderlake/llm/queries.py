"""Predefined queries over a corpus directory that stores each table as ``NAME.parquet``.

Each query applies one operator to a full table and returns a summary of its output.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import toxicity, warc
from orderlake.llm.decontamination import find_contamination
from orderlake.llm.embeddings import cluster_embeddings
from orderlake.llm.language_model import score_texts
from orderlake.llm.licenses import scan_licenses
from orderlake.llm.packing import pack_documents, explode_pieces
from orderlake.llm.simhash import cluster_by_simhash
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.operators.skew import salted_join
from orderlake.scratch import new_scratch_path, store

# DuckDB equivalent of ``archived_pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""


def read(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def train_toxicity_model(docs: DataFrame, corpus_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out one of four folds."""
    labels = read(docs.sparkSession, corpus_dir, "labels")
    return toxicity.train_toxicity(docs, labels.filter(~_in_fold(2, of=4)))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, offending sentences and holdout flag."""
    docs = read(spark, corpus_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(docs, corpus_dir))
    held_out = _in_fold(2, of=4).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "offending")


def license_mentions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of MIT, Apache or GPL name matches."""
    name_matches = F.filter("matches", lambda match: match["kind"] == "name")
    return scan_licenses(read(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(name_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read(spark, corpus_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and metrics for its longest match."""
    contamination = find_contamination(
        read(spark, corpus_dir, "documents"), read(spark, corpus_dir, "benchmark")
    )
    longest_match = F.get("matches", 0)
    metric_names = ("matched_words", "coverage", "changed_slots")
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        *(
            F.coalesce(longest_match[name], F.lit(0)).alias(name)
            for name in metric_names
        ),
        longest_match["item_id"].alias("item_id"),
    )


def near_duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its cluster's minimum id."""
    return cluster_embeddings(read(spark, corpus_dir, "embeddings")).vectors


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back and resolve each revisit record to its payload."""
    archive_path = new_scratch_path(spark, "archive")
    warc.write_archive(
        read(spark, corpus_dir, "pages"), archive_path, datetime.now(UTC)
    )
    records = warc.read_archive(spark, archive_path)
    with_size = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    records = store(with_size.drop("payload", "url"), "archived-records")
    responses = records.filter(F.col("record_type") == "response").select(
        F.col("record_id").alias("source"),
        F.col("page_id").alias("source_page"),
        "payload_bytes",
    )
    with_source = records.withColumn("source", F.coalesce("refers_to", "record_id"))
    return salted_join(
        with_source.drop("payload_bytes"), responses.distinct(), ["source"]
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("source_page")).alias(
            "refers_to"
        ),
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a language model with one of five folds held out, then score every document."""
    held_out = _in_fold(1, of=5)
    scored = score_texts(read(spark, corpus_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_into_pieces(read(spark, corpus_dir, "documents")).drop("ids")


def pack_into_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the word-level tokenizer and return each piece's ids and checksum."""
    sequences = pack_documents(
        docs, _tokenizer("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def stored_token_ids(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to encoded token files and read back their offsets and checksums."""
    tokens_path = new_scratch_path(spark, "tokens")
    tokenizer_path = _tokenizer("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read(spark, corpus_dir, "documents"), tokens_path, tokenizer_path, end_id=0
    )
    stored_tokens = read_token_files(spark, tokens_path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` stable folds (false if null)."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _tokenizer(filename: str, tokenizer_dir: str | None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)
