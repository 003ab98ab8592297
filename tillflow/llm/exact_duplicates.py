"""Exact deduplication by deterministic block naming, after Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer id (the
``name`` column). Adjacent ids are then paired and the pairs assigned ids in the same way, until
each text is reduced to one id. Contents are compared at every step and hashes are only used for
bucketing, so two texts get the same content id if and only if they are equal.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import WHITESPACE_CHAR_CLASS, row_key, sanitize_text
from tillflow.operators.joins import lookup_join
from tillflow.storage.scratch import materialize

BLOCK_CHARS = 1024
NUM_BUCKETS = 1 << 16

# A bucket is skewed if its block count exceeds _SKEW_FACTOR * mean + _SKEW_MARGIN.
_SKEW_FACTOR = 4
_SKEW_MARGIN = 64


def normalize_whitespace() -> Column:
    """Collapse each whitespace run in ``text`` to one space. Single spaces are not rewritten."""
    return F.regexp_replace(
        sanitize_text(),
        f"[{WHITESPACE_CHAR_CLASS}](?:[{WHITESPACE_CHAR_CLASS}]+|(?<! ))",
        " ",
    )


def find_exact_duplicates(
    docs: DataFrame, block_chars: int = BLOCK_CHARS, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Group exact duplicates, returning row_key, doc_id, keep_id, group_size and kept per document.

    Texts of any length are duplicates if they are equal after whitespace normalization; null is
    treated as empty. The minimum id of each group (``keep_id``) is kept. Repeated rows with the
    same id count as one document and produce one row. A row with a null id is kept only if all
    ids in its group are null. Other columns are ignored, and empty input returns an empty result.
    """
    doc_id = F.col("row_key.id")
    content_ids = compute_content_ids(docs, block_chars, buckets)
    groups = content_ids.groupBy("level", "name").agg(
        F.min(doc_id).alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = doc_id.eqNullSafe(F.col("keep_id")).alias("kept")
    members = lookup_join(content_ids, groups, ["level", "name"])
    return members.select(
        "row_key", doc_id.alias("doc_id"), "keep_id", "group_size", is_kept
    )


def compute_content_ids(
    docs: DataFrame, block_chars: int = BLOCK_CHARS, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Return each document's ``row_key``, final id (``name``) and the ``level`` that produced it.

    Content ids depend on the corpus, but not on its partitioning. Each level has half the rows of
    the previous one and is materialized, which keeps query plans short and survives executor loss.
    """
    levels = [
        materialize(_assign_block_ids(_split_into_blocks(docs, block_chars), buckets))
    ]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            materialize(_assign_pair_ids(levels[-1].filter("width > 1"), buckets))
        )
    final_ids = (
        level_ids.filter("width = 1").select(
            "row_key", F.lit(level).alias("level"), "name"
        )
        for level, level_ids in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, final_ids).distinct()


def _split_into_blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """Return one row per ``block``, with its ``position`` and the block count (``width`` >= 1)."""
    blocks = F.regexp_extract_all(
        normalize_whitespace(), F.lit(f"(?s).{{1,{block_chars}}}"), 0
    )
    with_blocks = docs.select(row_key().alias("row_key"), blocks.alias("blocks"))
    with_width = with_blocks.withColumn("width", F.greatest(F.size("blocks"), F.lit(1)))
    exploded = with_width.select(
        "row_key", "width", F.posexplode_outer("blocks").alias("position", "block")
    )
    return exploded.fillna({"position": 0, "block": ""})


def _assign_block_ids(blocks: DataFrame, buckets: int) -> DataFrame:
    """Replace each block with its id, shuffling the text only once.

    Skewed buckets, e.g. those holding a very common block, are salted across several buckets. Each
    assigns ids independently, so one representative per block and bucket (``witness``) is then
    used to map equal blocks to their minimum id.
    """
    blocks = blocks.withColumn("bucket", F.pmod(F.xxhash64("block"), F.lit(buckets)))
    # Safe to broadcast: at most one row per bucket, and the bucket count is fixed.
    with_skew = blocks.join(
        F.broadcast(_find_skewed_buckets(blocks, buckets)), "bucket", "left"
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64("row_key", "position"), "portions"))
    salted = with_skew.withColumn(
        "bucket", F.pmod(F.col("bucket") + salt, F.lit(buckets))
    )

    bucket_window = Window.partitionBy("bucket").orderBy("block")
    is_first = F.row_number().over(bucket_window) == F.rank().over(bucket_window)
    representative = F.when(
        F.col("portions").isNotNull() & is_first, F.col("block")
    ).alias("witness")
    block_id = _bucket_rank_id(buckets, "block")
    with_ids = materialize(
        salted.select("row_key", "width", "position", block_id, representative)
    )

    min_id = F.min("name").over(Window.partitionBy("witness")).alias("least")
    id_mapping = with_ids.filter(F.col("witness").isNotNull()).select("name", min_id)
    mapped = with_ids.join(id_mapping.filter("name != least"), "name", "left")
    return mapped.select(
        "row_key", "width", "position", F.coalesce("least", "name").alias("name")
    )


def _find_skewed_buckets(blocks: DataFrame, buckets: int) -> DataFrame:
    bucket_sizes = materialize(blocks.groupBy("bucket").count())
    total_blocks = bucket_sizes.agg(F.sum("count")).first()[0] or 0
    num_salts = F.ceil(
        F.col("count") / (_SKEW_FACTOR * total_blocks / buckets + _SKEW_MARGIN)
    )
    return bucket_sizes.select("bucket", num_salts.alias("portions")).filter(
        "portions > 1"
    )


def _assign_pair_ids(level_ids: DataFrame, buckets: int) -> DataFrame:
    """Build the next level by pairing adjacent ids. An unpaired last id gets the sentinel 0."""

    def child_id(parity: int) -> Column:
        return F.max(
            F.when(F.col("position") % 2 == parity, F.col("name")).otherwise(0)
        )

    width = F.shiftright(F.col("width") + 1, 1)
    position = F.shiftright("position", 1)
    pairs = level_ids.groupBy(
        "row_key", width.alias("width"), position.alias("position")
    ).agg(child_id(0).alias("left"), child_id(1).alias("right"))
    distinct = pairs.select("left", "right").distinct()
    bucketed = distinct.withColumn(
        "bucket", F.pmod(F.xxhash64("left", "right"), F.lit(buckets))
    )
    pair_ids = bucketed.select(
        "left", "right", _bucket_rank_id(buckets, "left", "right")
    )
    return lookup_join(pairs, pair_ids, ["left", "right"]).drop("left", "right")


def _bucket_rank_id(buckets: int, *key_cols: str) -> Column:
    """Derive a unique positive id for each distinct key from its bucket and its rank within it."""
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy(*key_cols))
    return (rank.cast("long") * buckets + F.col("bucket")).alias("name")
