"""Jobs that run each operator over a data directory with production parameters.

The jobs report checksums where the operators produce texts, ids or files, so that two runs can be
compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import quality
from tillflow.llm.boilerplate import remove_boilerplate
from tillflow.llm.corpus import load_documents, load_pages, row_key
from tillflow.llm.exact_duplicates import find_exact_duplicates, normalize_whitespace
from tillflow.llm.near_duplicates import find_near_duplicate_groups
from tillflow.llm.packing import tokenize_and_chunk, pack_pieces
from tillflow.llm.pieces import encode_pieces
from tillflow.llm.pii import detect_pii, fit_span_model
from tillflow.llm.pii_patterns import BASE_KINDS
from tillflow.llm.token_counts import build_length_histogram, compute_token_lengths
from tillflow.llm.token_shards import read_token_documents, write_token_shards
from tillflow.llm.tokenizing import resolve_tokenizer_path
from tillflow.llm.warc import read_archives, write_archives
from tillflow.storage.files import create_scratch_dir

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the ids and text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded = encode_pieces(
        load_documents(spark, data_dir), model_path, with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.xxhash64("starts", "ends").alias("spans_hash"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all pages as dictionary-compressed WARC files and read back the record metadata."""
    archive_dir = f"{work_dir or create_scratch_dir(spark).uri}/warc"
    write_archives(load_pages(spark, data_dir), archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def cross_site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources and count the removals per document."""
    cleaned = remove_boilerplate(load_documents(spark, data_dir))
    return cleaned.select("row.doc_id", "row.source", "n_removed", "text")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate component (Jaccard 0.8)."""
    return find_near_duplicate_groups(load_documents(spark, data_dir)).drop("row_key")


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the placement of each piece."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_chunk(
        load_documents(spark, data_dir), tokenizer_path, EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def token_shard_round_trip(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as grammar-compressed token shards, then read back and checksum them."""
    shard_dir = f"{work_dir or create_scratch_dir(spark).uri}/tokens"
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_shards(
        load_documents(spark, data_dir), shard_dir, tokenizer_path, EOS_TOKEN_ID
    )
    documents = read_token_documents(spark, shard_dir)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length, with quantiles and the totals at each length limit."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return build_length_histogram(
        compute_token_lengths(load_documents(spark, data_dir), tokenizer_path)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    docs = load_documents(spark, data_dir)
    digest = F.sha2(normalize_whitespace(), 256).alias("text_sha256")
    digests = docs.select(row_key().alias("row_key"), digest)
    return find_exact_duplicates(docs).join(digests, "row_key").drop("row_key")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document, returning counts by base kind and all spans as kind:start:end."""
    docs = load_documents(spark, data_dir)

    def count_spans(kind: str) -> Column:
        matching = F.filter("base_spans", lambda span: span["kind"] == kind)
        return F.size(matching).cast("long").alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        texts = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(texts, ",")

    return detect_pii(docs, fit_span_model(docs)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and production policy decision."""
    evaluated = quality.apply_policy(
        quality.compute_quality_metrics(load_documents(spark, data_dir))
    )
    flagged = evaluated.withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(F.col("failures"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return flagged.select(
        *leading_cols, *(c for c in flagged.columns if c not in leading_cols)
    )
