"""Predefined pipelines that run the operators on the tables in a data directory.

They output digests instead of texts and token ids, for comparison across runs or systems.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.llm.chunked_bpe import encode_documents
from flowwarden.llm.corpus import text_or_empty, split_words
from flowwarden.llm.lines import remove_repeated_lines
from flowwarden.llm.packing import split_into_pieces, pack_pieces
from flowwarden.llm.quality import calibrate_cutoffs, apply_quality_rules
from flowwarden.llm.sharding import shard_documents
from flowwarden.llm.simhash import find_near_duplicate_groups
from flowwarden.llm.substrings import remove_duplicate_spans
from flowwarden.llm.token_files import read_token_files, write_token_files
from flowwarden.llm.tokens import TOKEN_ID_DTYPE
from flowwarden.llm.urls import UrlRule, classify_urls, learn_templates, url_path
from flowwarden.operators.joins import skew_aware_join
from flowwarden.sources.storage import make_unique_path
from flowwarden.sources.tables import read_table

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
NUM_SHARDS = 16
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and verdicts, using cutoffs calibrated per language on ``labels``."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    cutoffs = calibrate_cutoffs(docs, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its path template.

    A page whose last path segment is a document id inherits the quality label of that
    document. Other pages are unlabelled.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    url_doc_id = F.regexp_extract(url_path(), r"/([0-9]+)(\.html|/)?$", 1).try_cast(
        "long"
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy(F.col("doc_id").cast("long").alias("shown"))
        .agg((F.max("quality") == 1).alias("good"))
    )
    labelled_pages = skew_aware_join(
        pages.withColumn("shown", url_doc_id), labels, ["shown"], "left"
    )
    return classify_urls(pages, learn_templates(labelled_pages), URL_RULES).drop("url")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines from each document."""
    deduplicated_df = remove_repeated_lines(_texts(spark, data_dir))
    return deduplicated_df.select("doc_id", "n_lines", "n_removed_lines", "text")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component's minimum id (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(_texts(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; return word counts and a digest of the rest."""
    text_digest = F.sha2(F.array_join(split_words(text_or_empty()), " "), 256).alias(
        "kept_sha256"
    )
    deduplicated_df = remove_duplicate_spans(_texts(spark, data_dir))
    return deduplicated_df.select("doc_id", "n_words", "n_removed", text_digest)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document, reusing shared chunks, and decode it again."""
    return encode_documents(_texts(spark, data_dir), round_trip=True).select(
        "doc_id",
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_shared_chunks",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the placement of each piece."""
    pieces = split_into_pieces(_texts(spark, data_dir), SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to seekable token files, then read back a summary of each document."""
    output_dir = make_unique_path(spark, "token-store")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, EOS_TOKEN_ID
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of nearly equal byte size.

    Adding a shard moves all shard boundaries, so ``grown_shard`` is always null.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(
        docs.withColumn("text_crc32", F.crc32(text_or_empty())), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )
