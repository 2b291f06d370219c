"""Queries that run the corpus operators with production settings on a warehouse's `documents` and `labels` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import settings
from spokeline.llm.corpus import WHITESPACE_PATTERN, texts
from spokeline.llm.exact_dedup import mark_exact_duplicates, without_spaces
from spokeline.llm.fingerprints import cluster_by_edit_distance
from spokeline.llm.jaccard import find_similar_groups
from spokeline.llm.licenses import scan_licenses
from spokeline.llm.mixing import plan_mix
from spokeline.llm.packing import pack_sequences, explode_pieces
from spokeline.llm.quality import score_quality
from spokeline.llm.substrings import remove_duplicate_substrings
from spokeline.llm.surrogates import replace_entities
from spokeline.llm.token_files import read_token_files, write_token_files
from spokeline.session import scratch_path
from spokeline.sources.warehouse import read_table


def _documents(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "documents")


def edit_near_copies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate cluster (edit distance up to 5%, or eight characters)."""
    return cluster_by_edit_distance(_documents(spark, warehouse)).withColumn(
        "fingerprint", F.lower(F.hex("fingerprint"))
    )


def exact_copies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    docs = texts(_documents(spark, warehouse)).withColumn(
        "text_sha256", F.sha2(without_spaces(F.col("text")), 256)
    )
    marked_docs = mark_exact_duplicates(docs, without_spaces, prefer_longest=True)
    return marked_docs.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shingle_components(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's near-duplicate component (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return find_similar_groups(_documents(spark, warehouse)).select(
        "doc_id", "n_shingles", "component_id"
    )


def license_labels(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect each document's licenses by fixed phrase (`base`) or by template match.

    `score` is the highest containment of a matching template in any block of the document, or 0 if none matches.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(_documents(spark, warehouse)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    docs = _documents(spark, warehouse)
    pieces = explode_pieces(
        pack_sequences(docs, settings.packing_vocabulary(), short_sequences=True)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = _documents(spark, warehouse)
    plan = plan_mix(docs, settings.build_mix_config(docs))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Remove passages found in earlier documents, and return removed word counts and a hash of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    deduplicated_docs = remove_duplicate_substrings(_documents(spark, warehouse))
    return deduplicated_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def surrogate_texts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates, and the number of replacements."""
    docs = _documents(spark, warehouse).select("doc_id", "text")
    pseudonymized_docs = replace_entities(docs, settings.get_surrogate_key(docs))
    return pseudonymized_docs.select(
        "doc_id", "text", F.size("entities").cast("long").alias("n_entities")
    )


def quality_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score each document's quality. `held_out` rows are excluded from training, so they can be used for evaluation."""
    docs = _documents(spark, warehouse).select("doc_id", "text")
    predicted = (
        (F.col("score") >= settings.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored_docs = score_quality(
        docs, settings.train_warehouse_quality_model(docs, warehouse)
    )
    return scored_docs.select(
        "doc_id", settings.is_held_out().alias("held_out"), "score", predicted
    )


def token_file_index(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(_documents(spark, warehouse), path, settings.archive_vocabulary())
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
