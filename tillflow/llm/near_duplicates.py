"""Near-duplicate detection using an exact self-join on the Jaccard similarity of word shingles.

1. Split each text into segments (see ``segments``). A text with more unique segments than the
   number of differences allowed in a match cannot have a match. This prunes most of a corpus.
2. Collapse remaining texts with the same words into one node. Index the nodes' segments and
   one-deletion neighbourhoods, and allocate each node's probes by posting list length.
3. Compare each node with its anchor, the most likely match. Nodes that match the same anchor form
   a cluster (``family``) that is already connected and needs no internal comparisons. Nodes that
   fail against the same anchor also form a cluster, whose internal similarity is unknown.
4. Resolve probes to clusters rather than individual nodes, so no group is expanded into all its
   pairs. Verify each node exactly against the members of every cluster its probes hit.
5. Compute connected components over the matches.

No candidate is capped or dropped. The cost is linear for a group of duplicates that are all close
to one text. Only texts just below the threshold take quadratic work, which is spread over tasks.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import select_id_and_text, row_key, sanitize_text
from tillflow.llm.segment_index import (
    plan_probes,
    find_unique_segments,
    find_shared_entries,
)
from tillflow.llm.segments import SimilarityConfig, words_of
from tillflow.llm.verification import BLOCK_SHINGLES, verify_pairs, verify_visits
from tillflow.llm.workers import Batches, map_batches, encode_utf8
from tillflow.operators.graph import connected_components
from tillflow.operators.joins import lookup_join
from tillflow.session import session_settings
from tillflow.storage.scratch import materialize

# A node id packs novelty and rarity levels, each from 0 to this value, above its unique low bits.
_MAX_NOVELTY_LEVEL = 31
_UNIQUE_BITS = 53
# Each step is materialized, so Spark need not keep its shuffle files until the application ends.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Group near duplicates, returning row_key, doc_id, n_shingles, component_id and kept per row.

    ``component_id`` is the minimum id in the document's connected component and identifies the
    document to keep. Texts are compared in full, regardless of length. A text that is null or has
    no words matches nothing. Repeated rows get the same result. A row with a null id is matched
    normally, but is kept only if all ids in its group are null. Other columns are ignored, and
    empty input returns an empty result.

    ``count_links`` adds ``n_links``, the number of other rows that a row matches directly. This
    also requires comparisons within clusters, which is quadratic in their distinct texts.
    """
    texts = docs.select(row_key().alias("row_key"), sanitize_text().alias("text"))
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        profiles = materialize(_build_profiles(texts, config))
        candidates = _find_candidates(
            profiles, find_unique_segments(select_id_and_text(docs), config)
        )
        nodes = materialize(_build_nodes(texts, candidates))
        edges = materialize(_build_edges(nodes, config, block_shingles, count_links))

    components = materialize(connected_components(nodes.drop("text"), edges))
    canonical_keys = components.groupBy("component").agg(
        F.min("first")["row_key"].alias("keeper")
    )
    group_lookup = lookup_join(components, canonical_keys, ["component"]).drop("size")
    canonical_key = F.coalesce("keeper", "row_key")
    columns = [
        F.col("row_key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        canonical_key["id"].alias("component_id"),
        (canonical_key == F.col("row_key")).alias("kept"),
    ]
    if count_links:
        link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        group_lookup = group_lookup.join(link_counts, "node", "left")
        columns.append(
            F.zeroifnull(F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
        )
    return profiles.join(group_lookup, "wording", "left").select("row_key", *columns)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns. Repeated rows appear once."""
    canonical_keys = (
        find_near_duplicate_groups(docs, config).filter("kept").select("row_key")
    )
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    return (
        rows.join(canonical_keys, "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def _build_profiles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count (``size``), word digest (``wording``) and band reaches."""

    def profile_batches(batches: Batches) -> Batches:
        for batch in batches:
            sizes, digests = [], []
            for words in map(words_of, encode_utf8(batch["text"])):
                sizes.append(len(set(config.shingles(words))))
                digests.append(hashlib.sha256(b" ".join(words)).digest())
            reaches = [{b: config.reach(n, b) for b in config.bands(n)} for n in sizes]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "size": pa.array(sizes, pa.int64()),
                    "wording": pa.array(digests, pa.binary()),
                    "reaches": pa.array(reaches, pa.map_(pa.int64(), pa.int64())),
                }
            )

    schema = "row_key struct<id long, text long>, size long, wording binary, reaches map<long,long>"
    return map_batches(texts, profile_batches, schema)


def _find_candidates(profiles: DataFrame, unique_segments: DataFrame) -> DataFrame:
    """Return the profiles of texts that may have a match, with a ``novelty`` score from 0 to 1.

    Unique segments are counted per id, so rows that share an id cannot be pruned.
    """
    doc_id = F.col("row_key.id")
    bands = profiles.select(
        doc_id.alias("doc_id"), F.explode("reaches").alias("band", "reach")
    )
    band_stats = (
        bands.unionByName(unique_segments, allowMissingColumns=True)
        .groupBy("doc_id", "band")
        .agg(
            F.count("reach").alias("rows"),
            F.max("reach").alias("reach"),
            F.count_if(F.col("reach").isNull()).alias("private"),
        )
    )
    doc_stats = band_stats.groupBy("doc_id").agg(
        F.bool_and(F.expr("rows = 1 AND private > reach")).alias("is_alone"),
        F.min(F.expr("least(1, private / (reach + 1))")).alias("novelty"),
    )
    return profiles.join(
        doc_stats.filter("NOT is_alone"), doc_id.eqNullSafe(F.col("doc_id"))
    )


def _build_nodes(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build one node per word digest. Likely originals sort first: least novel, then most copied."""
    first_key = F.min(
        F.struct(F.col("row_key.id").isNull().alias("unnamed"), "row_key")
    )
    groups = candidates.groupBy("wording", "size").agg(
        first_key.alias("first"),
        F.min("novelty").alias("novelty"),
        F.count("*").alias("copies"),
    )
    representatives = texts.join(
        materialize(groups), F.col("row_key") == F.col("first.row_key")
    )
    novelty = F.ceil(F.col("novelty") * _MAX_NOVELTY_LEVEL)
    rarity = F.greatest(_MAX_NOVELTY_LEVEL - F.floor(F.log2("copies")), F.lit(0))
    rank = F.shiftleft(novelty * (_MAX_NOVELTY_LEVEL + 1) + rarity, _UNIQUE_BITS)
    node_id = (rank + F.monotonically_increasing_id()).alias("node")
    return representatives.dropDuplicates(["wording"]).select(
        node_id, *groups.columns, "text"
    )


def _build_edges(
    nodes: DataFrame, config: SimilarityConfig, block_shingles: int, count_links: bool
) -> DataFrame:
    """Return enough (node, other) edges to connect all matching nodes, along with link counts."""
    entries = materialize(find_shared_entries(nodes, config))
    probe_plans = materialize(plan_probes(entries, config))
    anchor_pairs = probe_plans.filter("anchor != node").select(
        "node", F.col("anchor").alias("other")
    )
    anchor_results = materialize(verify_pairs(anchor_pairs, nodes, config))

    # The cluster id is the anchor's id for a match, and its bitwise complement for a non-match.
    cluster_id = F.coalesce(
        F.min(F.when(F.col("linked"), F.col("other"))), -1 - F.min("other")
    )
    anchor_clusters = anchor_results.groupBy("node").agg(cluster_id.alias("family"))
    assignments = nodes.select("node").join(anchor_clusters, "node", "left")
    clusters = materialize(
        assignments.withColumn("family", F.coalesce("family", "node"))
    )

    indexed = entries.filter("indexed").join(clusters, "node")
    postings = indexed.select("signature", "shortened", "family").distinct()
    probes = probe_plans.join(clusters.toDF("node", "own"), "node").select(
        "node",
        "own",
        F.inline(
            F.concat(
                _build_probes("in_whole", False), _build_probes("in_shortened", True)
            )
        ),
    )
    hits = probes.join(postings, ["signature", "shortened"])
    hits_to_verify = hits if count_links else hits.filter("family != own OR family < 0")
    candidate_clusters = hits_to_verify.select("node", "family").distinct()
    edges = verify_visits(candidate_clusters, clusters, nodes, config, block_shingles)
    return edges.unionByName(
        anchor_results.filter("linked").drop("linked"), allowMissingColumns=True
    )


def _build_probes(signatures_col: str, shortened: bool) -> Column:
    shortened_flag = F.lit(shortened).alias("shortened")
    return F.transform(
        signatures_col, lambda sig: F.struct(sig.alias("signature"), shortened_flag)
    )
