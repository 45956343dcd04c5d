"""The operators applied to a folder of tables: ``documents``, ``pages``, ``benchmark``, ``labels``,
``conversations`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .bpe import decode_ids, encode_texts
from .chat import rotate_perspectives
from .clustering import cluster_vectors
from .decontamination import leaked_items
from .language import fit_languages, identify_languages
from .near_duplicates import near_duplicate_groups
from .passages import remove_repeated_passages
from .quality import text_quality
from .toxicity import fit_toxicity, toxicity_scores
from .url_filter import Rule, fit_url_model, host_and_path, judge_urls, matching_rule
from .vector_duplicates import near_duplicate_vectors
from .warc import mark_revisits, read_archives, write_archives

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(folds: int) -> Column:
    """Which of several folds a document belongs to, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's address. Addresses that a rule decides also teach the model that judges the rest."""
    pages = table(spark, folder, "pages")
    host, path = host_and_path(F.col("url"))
    known = pages.select(host.alias("host"), path.alias("path")).withColumn("verdict", matching_rule(URL_RULES, "verdict"))
    return judge_urls(pages, URL_RULES, fit_url_model(known))


def dedup_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold, and where they were."""
    return remove_repeated_passages(table(spark, folder, "documents")).select("doc_id", "text", "removed")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list what the archives hold."""
    path = scratch_path(spark, "archives")
    write_archives(mark_revisits(table(spark, folder, "pages")), path)
    return read_archives(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of both make runs comparable."""
    tokens = encode_texts(table(spark, folder, "documents"), tokenizer_path())
    both = decode_ids(tokens, tokenizer_path())
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return text_quality(table(spark, folder, "documents"))


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from each speaker's point of view."""
    return rotate_perspectives(table(spark, folder, "conversations"))


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicate_groups(table(spark, folder, "documents"), shingle_words=2)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold of three is held out from training."""
    docs = table(spark, folder, "documents")
    found = identify_languages(docs, fit_languages(docs.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold of five is held out from training."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels").where(fold(5) != 0))
    found = toxicity_scores(docs, model)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label that point almost the same way."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster among forty, and how tight the clusters are."""
    return cluster_vectors(table(spark, folder, "embeddings"))
