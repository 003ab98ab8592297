"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input schema, so a stage can be rerun or inspected independently. See each stage's operator for
how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.boilerplate import remove_boilerplate
from tillflow.llm.corpus import WORD, load_documents, rebuild_documents
from tillflow.llm.jobs import EOS_TOKEN_ID, WORD_TOKENIZER
from tillflow.llm.near_duplicates import drop_near_duplicates
from tillflow.llm.packing import tokenize_and_chunk, pack_pieces
from tillflow.llm.pii import fit_span_model, mask_pii
from tillflow.llm.quality import filter_by_policy
from tillflow.llm.tokenizing import resolve_tokenizer_path
from tillflow.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the production quality policy."""
    return filter_by_policy(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents that contain only boilerplate."""
    cleaned_df = remove_boilerplate(docs)
    return rebuild_documents(
        cleaned_df.filter((F.col("n_removed") == 0) | F.col("text").rlike(WORD))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII span with a placeholder for its entity type."""
    return rebuild_documents(mask_pii(docs, fit_span_model(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    chunks_df = tokenize_and_chunk(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    packing_columns = ("doc_tokens", "sequence_id", "offset", "ids")
    return pack_pieces(chunks_df).select(
        "doc_id", "start", "length", checksum, *packing_columns
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
