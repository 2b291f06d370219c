"""Near-duplicate detection using fingerprints whose Hamming distance tracks the edit distance between texts.

See `edit_embedding` for the fingerprints. Candidate pairs share either an LSH band of samples (Zhang and Zhang, 2017),
which finds pairs with few edits, or one of the `gram_bands`, which find pairs with many. Candidates are pruned by
`gram_counts` and then verified by exact edit distance, so false negatives are possible but false positives are not.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName
from spokeline.llm.arrays import to_list_array, packed
from spokeline.llm.corpus import stored, materialize_with_metrics, texts
from spokeline.llm.edit_distance import pairs_within_edit_distance
from spokeline.llm.edit_embedding import EditEmbedding
from spokeline.llm.exact_dedup import content_hash
from spokeline.llm.gram_bands import compute_band_count, compute_gram_bands
from spokeline.llm.gram_counts import edit_distance_lower_bound, gram_counts
from spokeline.llm.linking import assign_clusters
from spokeline.llm.pair_grid import filter_pairs
from spokeline.llm.tasks import ship_library
from spokeline.operators.joins import lookup_join, filter_by_keys

# Minimum edit budget, so that even short texts can differ by a word.
_MIN_EDITS = 8
# The low bits of a node id encode its length class, so that pairs of similar length can be verified together.
_LENGTH_CLASSES = 64


def with_fingerprints(
    df: DataFrame, embedding: EditEmbedding = EditEmbedding(), **columns: str
) -> DataFrame:
    """Add a `fingerprint` column of `walks` times `samples` bytes, computed from the full `text`.

    Keyword arguments map other output column names to their source text columns; existing columns of those names are
    replaced. A fingerprint depends only on its text, so duplicate rows match, and null is treated as an empty string.
    Samples span the whole text regardless of length. Empty input gives empty output.
    """

    def embed_batch(batch: pa.Array) -> pa.Array:
        width = embedding.walks * embedding.samples
        return packed(
            embedding.fingerprints(batch).ravel(), width * np.arange(len(batch) + 1)
        )

    ship_library(df.sparkSession)
    fingerprint_udf, columns = F.arrow_udf(embed_batch, "binary"), columns or {
        "fingerprint": "text"
    }
    return df.withColumns(
        {
            name: fingerprint_udf(F.coalesce(text_col, F.lit("")))
            for name, text_col in columns.items()
        }
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching samples in two fingerprints: 1 for identical texts, near 0 for unrelated ones."""
    positions = F.sequence(F.lit(1), F.length(left))
    return F.size(
        F.filter(
            positions,
            lambda pos: F.substring(left, pos, 1) == F.substring(right, pos, 1),
        )
    ) / F.length(left)


def compute_band_keys(
    fingerprint: ColumnOrName,
    embedding: EditEmbedding = EditEmbedding(),
    band_samples: int = 6,
) -> Column:
    """Hash a fingerprint's LSH bands: windows of `band_samples` samples from one walk, overlapping by half."""
    if not 1 <= band_samples <= embedding.samples:
        raise ValueError("A band has from one to all samples of a walk")
    band_offsets = range(
        0, embedding.samples - band_samples + 1, (band_samples + 1) // 2
    )
    starts = [
        walk * embedding.samples + offset + 1
        for walk in range(embedding.walks)
        for offset in band_offsets
    ]
    return F.transform(
        F.lit(starts),
        lambda start: F.xxhash64(start, F.substring(fingerprint, start, band_samples)),
    )


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edits: int | None = None,
    embedding: EditEmbedding = EditEmbedding(),
    band_samples: int = 6,
    percent: int = 5,
) -> DataFrame:
    """Cluster near duplicates into connected components.

    Returns `doc_id`, `fingerprint` and `class_id` (the smallest id in the cluster) for each input row.

    Two texts are near duplicates if their edit distance is at most `percent` of the longer text's length, or eight
    edits if that is more. `max_edits` sets a fixed budget for all lengths instead. An edit inserts, deletes or
    substitutes one code point.

    Identical texts, and therefore duplicate rows, are always in the same cluster; null is treated as an empty string.
    Other pairs are found with the recall documented in `compute_band_count`; the number of bands needed rises steeply
    with `percent`. Recall is lower for pairs that differ by more than that percentage, such as very short texts.
    `class_id` is null only if all ids in the cluster are null. Other columns are ignored, and empty input gives empty
    output. `docs` is scanned again to fetch the candidate texts.
    """
    if not 0 < percent < 100:
        raise ValueError("The share of edits lies between 0 and 100 percent")
    keyed_df = texts(docs).withColumn("text_key", content_hash(F.col("text")))
    fingerprints_df = with_fingerprints(keyed_df, embedding).withColumns(
        {"size": F.length("text"), "grams": _compute_gram_band_keys(percent)}
    )
    fingerprints_df = fingerprints_df.withColumn(
        "counts", F.arrow_udf(gram_counts, "binary")("text")
    )
    fingerprints_df = stored(fingerprints_df.drop("text"), "fingerprints")
    node_id = F.monotonically_increasing_id() * _LENGTH_CLASSES + F.floor(
        2 * F.log2(F.col("size") + 1.0)
    )
    distinct_df = stored(
        fingerprints_df.drop("doc_id").distinct().withColumn("node", node_id), "texts"
    )

    def compute_edit_budget(size: Column, size_percent: int = 100) -> Column:
        """Return the number of edits allowed when `size` is `size_percent` percent of the longer text's length."""
        relative_budget = F.call_function(
            "div", size.cast("long") * percent, F.lit(size_percent)
        )
        return (
            F.greatest(relative_budget, F.lit(_MIN_EDITS))
            if max_edits is None
            else F.lit(max_edits)
        )

    def verify_pairs(pairs_df: DataFrame) -> DataFrame:
        nodes = distinct_df.withColumn(
            "edits", compute_edit_budget(F.col("size")).cast("long")
        )
        counts_df = nodes.select("node", "edits", "counts")
        length_class = F.col("source") % _LENGTH_CLASSES
        pairs_df = stored(pairs_df, "pairs")
        pairs_df = stored(
            filter_pairs(
                pairs_df,
                length_class,
                counts_df,
                F.length("counts"),
                _passes_edit_lower_bound,
            ),
            "pairs",
        )
        endpoints_df = pairs_df.select(
            F.explode(F.array("source", "target")).alias("node")
        ).distinct()
        candidates_df = nodes.select("node", "size", "edits", "text_key").join(
            endpoints_df, "node", "semi"
        )
        candidates_df, metrics = materialize_with_metrics(candidates_df, "ends")
        texts_df = filter_by_keys(
            keyed_df, candidates_df.select("text_key"), metrics["rows"]
        ).dropDuplicates(["text_key"])
        texts_df = stored(
            texts_df.join(candidates_df, "text_key").select(
                "node", "size", "edits", "text"
            ),
            "texts",
        )
        return filter_pairs(
            pairs_df, length_class, texts_df, F.col("size"), _verify_edit_distance
        )

    max_match_length = F.col("size") + compute_edit_budget(F.col("size"), 100 - percent)
    buckets = F.concat(
        compute_band_keys("fingerprint", embedding, band_samples), "grams"
    )
    components_df = assign_clusters(
        _filter_bucket_collisions(distinct_df, buckets, max_match_length), verify_pairs
    ).select("node", "class")
    text_clusters_df = distinct_df.join(components_df, "node", "left").select(
        "text_key", F.coalesce("class", "node").alias("class")
    )
    clustered_df = fingerprints_df.join(text_clusters_df, "text_key")
    cluster_ids_df = clustered_df.groupBy("class").agg(
        F.min("doc_id").alias("class_id")
    )
    return lookup_join(clustered_df, cluster_ids_df, ["class"]).select(
        "doc_id", "fingerprint", "class_id"
    )


def _compute_gram_band_keys(percent: int) -> Column:
    """Compute the n-gram band keys of the `text` column."""
    num_bands = compute_band_count(percent)

    def hash_batch(batch: pa.Array) -> pa.Array:
        return to_list_array(
            compute_gram_bands(batch, num_bands).ravel(),
            num_bands * np.arange(len(batch) + 1),
        )

    return F.arrow_udf(hash_batch, "array<bigint>")("text")


def _get_edit_budgets(
    nodes: pa.Table, ones: np.ndarray, others: np.ndarray
) -> np.ndarray:
    budgets = nodes["edits"].to_numpy()
    return np.maximum(budgets[ones], budgets[others])


def _passes_edit_lower_bound(
    nodes: pa.Table, ones: np.ndarray, others: np.ndarray
) -> np.ndarray:
    return edit_distance_lower_bound(
        nodes["counts"], ones, others
    ) <= _get_edit_budgets(nodes, ones, others)


def _verify_edit_distance(
    nodes: pa.Table, ones: np.ndarray, others: np.ndarray
) -> np.ndarray:
    decoded = [
        text.as_py().decode(errors="replace")
        for text in nodes["text"].cast(pa.binary())
    ]
    return pairs_within_edit_distance(
        decoded, ones, others, _get_edit_budgets(nodes, ones, others)
    )


def _filter_bucket_collisions(
    nodes: DataFrame, buckets: Column, max_match_length: Column
) -> DataFrame:
    """Return the nodes that share a bucket with another node, with their shared buckets as `entries`.

    Most buckets have a single member and are dropped here.
    """
    members_df = nodes.select("node", "size", F.explode(buckets).alias("bucket"))
    collisions_df = (
        members_df.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    collisions_df, metrics = materialize_with_metrics(collisions_df, "buckets")
    entries = F.collect_list(F.struct("bucket", max_match_length.alias("reach"))).alias(
        "entries"
    )
    return stored(
        filter_by_keys(members_df, collisions_df, metrics["rows"])
        .groupBy("node", "size")
        .agg(entries),
        "entries",
    )
