"""Remove boilerplate lines shared by many sites, such as notices, menus and syndicated passages.

Lines are classified by their distinct site count, so repetition within one site has no effect.
The count is estimated for all lines with mergeable HyperLogLog sketches, then computed exactly
for lines whose estimate is within the error margin of the threshold.
"""

from functools import reduce
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import row_key
from tillflow.storage.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STD_ERRORS = 6
_TRIM_CHARS = " \t\x0b\x0c\r"


def extract_line_occurrences(docs: DataFrame, site_column: str = "source") -> DataFrame:
    """Return ``row_key``, ``site``, ``line_no`` and ``line_hash`` for each non-blank line.

    Text is split on line feeds, and each line is trimmed before computing its 128-bit hash.
    """
    # Sketches skip nulls and empty strings; hashing makes each count as a distinct site.
    site = F.xxhash64(F.col(site_column).cast("string")).alias("site")
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    trimmed_line = F.btrim("line", F.lit(_TRIM_CHARS))
    lines_df = docs.select(row_key().alias("row_key"), site, "text").select(
        "row_key", "site", exploded_lines
    )
    line_hash = F.unhex(F.md5(trimmed_line)).alias("line_hash")
    return lines_df.filter(trimmed_line != "").select(
        "row_key", "site", "line_no", line_hash
    )


def build_site_sketches(
    occurrences: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return a HyperLogLog sketch of ``sites`` and the ``first_doc_id`` for each ``line_hash``."""
    return occurrences.groupBy("line_hash").agg(
        F.hll_sketch_agg("site", sketch_bits).alias("sites"),
        F.min("row_key.id").alias("first_doc_id"),
    )


def merge_site_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the sketches of several crawls without rereading their documents."""
    by_line = reduce(DataFrame.unionByName, sketches).groupBy("line_hash")
    return by_line.agg(
        F.hll_union_agg("sites").alias("sites"),
        F.min("first_doc_id").alias("first_doc_id"),
    )


def find_boilerplate_lines(
    occurrences: DataFrame,
    sketches: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return lines on at least ``min_sites`` sites: line_hash, first_doc_id, n_sites, is_exact."""
    margin = max(1, _MARGIN_STD_ERRORS * 1.04 / sqrt(1 << sketch_bits) * min_sites)
    estimate = F.hll_sketch_estimate("sites").alias("n_sites")
    estimates_df = sketches.select("line_hash", "first_doc_id", estimate)
    candidates_df = materialize(
        estimates_df.filter(F.col("n_sites") >= min_sites - margin)
    )

    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline_df = occurrences.join(
        candidates_df.filter(~is_above_margin), "line_hash"
    )
    site_count = F.count_distinct("site").alias("n_sites")
    exact_counts_df = borderline_df.groupBy("line_hash", "first_doc_id").agg(site_count)
    confirmed_df = exact_counts_df.filter(F.col("n_sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return confirmed_df.unionByName(
        candidates_df.filter(is_above_margin).withColumn("is_exact", F.lit(False))
    )


def remove_boilerplate(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = True,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return each input ``row`` as a struct, its ``text`` without boilerplate, and ``n_removed``.

    With ``keep_first``, a boilerplate line is kept in the document with the lowest id, so that a
    syndicated article is not lost entirely. Other lines, including blank ones, are preserved
    verbatim and in order. Null text stays null, and text with every line removed becomes empty.
    Rows with a null site count as one site. Duplicate rows get the same result, and a row with a
    null id is never the first. Input columns are nested in ``row`` to avoid name collisions.
    """
    occurrences = materialize(extract_line_occurrences(docs, site_column))
    sketches = build_site_sketches(occurrences, sketch_bits)
    boilerplate_df = materialize(
        find_boilerplate_lines(occurrences, sketches, min_sites, sketch_bits)
    )
    matches_df = occurrences.join(boilerplate_df, "line_hash")
    if keep_first:
        matches_df = matches_df.filter(
            ~(F.col("row_key.id") == F.col("first_doc_id")).eqNullSafe(True)
        )
    removals_df = matches_df.groupBy("row_key").agg(
        F.collect_set("line_no").alias("removed")
    )

    keyed_df = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    is_changed = F.col("removed").isNotNull()
    split_df = keyed_df.join(removals_df, "row_key", "left").withColumn(
        "lines", F.when(is_changed, F.split("row.text", "\n"))
    )
    retained_indices = F.array_except(F.transform("lines", lambda _, i: i), "removed")
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return split_df.select(
        "row",
        F.when(is_changed, cleaned_text).otherwise(F.col("row.text")).alias("text"),
        F.zeroifnull(F.array_size("removed")).cast("long").alias("n_removed"),
    )
