"""Corpus table loaders and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.datasets import table_path, get_table_usage

# ASCII whitespace, for use inside a regex character class. Any other character is part of a word.
WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"
WORD = f"[^{WHITESPACE_CHAR_CLASS}]+"

# Minimum compressed input size per task, and the typical size of a Parquet row group.
_MIN_TASK_BYTES = 256 << 10
_ROW_GROUP_BYTES = 128 << 20


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table: doc_id, text, lang, source, n_chars."""
    return _load_table(spark, data_dir, "documents", "doc_id")


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``pages`` table: page_id, url, html."""
    return _load_table(spark, data_dir, "pages", "page_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a join key that matches results to their rows even when ids are null or duplicated."""
    return F.struct(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text")
    )


def rebuild_documents(rewritten_df: DataFrame) -> DataFrame:
    """Flatten each ``row`` into a document with the new ``text``, updating any ``n_chars``."""
    is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in rewritten_df.schema["row"].dataType.names:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
        )
    return rewritten_df.select(row.alias("row")).select("row.*")


def _load_table(
    spark: SparkSession, data_dir: str, name: str, partition_key: str
) -> DataFrame:
    """Load a table, repartitioning if it has too few splits. Large tables are never shuffled."""
    df = spark.read.parquet(table_path(data_dir, name))
    usage = get_table_usage(spark, data_dir, name)
    input_splits = max(usage.files, usage.bytes // _ROW_GROUP_BYTES)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, usage.bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions, partition_key)
        if num_partitions > 2 * input_splits
        else df
    )
