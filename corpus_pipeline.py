"""From raw documents to packed training sequences, in five stages. This file belongs to `spokeline.llm`.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the warehouse folder, and works on all that the stage before
it kept. All but the last return the columns of `docs`. Null texts count as empty, rows may be repeated or lack an id,
other columns may have any name, and an empty table stays empty; see each operator for the details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm import settings
from spokeline.llm.corpus import storing
from spokeline.llm.exact_dedup import drop_exact_duplicates, without_spaces
from spokeline.llm.jaccard import drop_near_duplicates
from spokeline.llm.mixing import mix
from spokeline.llm.packing import pack_sequences, explode_pieces
from spokeline.llm.quality import filter_by_quality_score
from spokeline.session import scratch_path, scratch_scope
from spokeline.sources.warehouse import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the warehouse labels. Duplicates are kept or dropped together."""
    return filter_by_quality_score(
        docs,
        settings.train_warehouse_quality_model(docs, sf_dir),
        settings.QUALITY_THRESHOLD,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return drop_exact_duplicates(docs, without_spaces, prefer_longest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Texts with no words are dropped.

    One document per source may be truncated to hit the target exactly, so `n_chars` is recomputed.
    """
    mixed = mix(docs, settings.build_mix_config(docs))
    return (
        mixed.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates, and pack them into sequences. Return one row per piece, with its ids."""
    return explode_pieces(
        pack_sequences(docs, settings.packing_vocabulary(), short_sequences=True)
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to shared scratch storage and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark), storing(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
