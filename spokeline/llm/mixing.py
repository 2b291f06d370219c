"""Weighted mixing of sources with exact word budgets.

Each document gets a hash-based random sort key. A source is repeated for as many full epochs as its budget allows.
For the remainder, its documents are range-sorted by key, and a distributed prefix sum of their sizes finds the cutoff.
Everything runs in the JVM, and neither a large source nor the list of sources is collected on a single node.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    ColumnPassthrough,
    row_key,
    materialize_with_metrics,
    text_or_empty,
)
from spokeline.llm.ordering import with_prefix_sums
from spokeline.operators.joins import lookup_join
from spokeline.operators.salting import salted_lookup_join


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `volume` times the corpus word count, using each source at most `max_epochs` times.

    `weights` has the columns `source` and `weight`; null is treated as a regular source. Sources without a positive
    weight are excluded, and the weights of duplicate entries are summed. `seed` determines the sampling order.
    """

    weights: DataFrame
    volume: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mix needs a volume of at least 0 and at least one epoch"
            )

    def draw(self) -> Column:
        """Return a document's random sort key, which is independent of partitioning and of other documents."""
        return row_key(F.col("source"), F.lit(self.seed))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `weight_cycle` round-robin to the sources, ordered by code point with nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    )
    indexed_sources = with_prefix_sums(
        sources, [], ["unnamed", "source"], place=F.lit(1)
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return indexed_sources.select(
        "source",
        F.get(weights, (F.col("place") % len(weight_cycle)).cast("int")).alias(
            "weight"
        ),
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns `doc_id`, `source`, `draw`, `size` (word count), `source_size`, `target` (the source's budget) and `taken`
    (words sampled) per row. For each source, `taken` sums to the rounded target, and at most one document is
    partially sampled. Budget that a source can't fill within `max_epochs` is redistributed to the others by weight.

    Null or blank texts have size 0 and are never sampled. Null ids and duplicate rows are treated like any others,
    but which duplicate gets which allocation is unspecified. Texts are counted in full regardless of length, other
    columns are ignored, and empty input returns no rows.
    """
    word_count = F.regexp_count(
        text_or_empty(), F.lit(f"{NON_WHITESPACE_PATTERN}+")
    ).cast("long")
    doc_sizes = docs.select(
        "doc_id", "source", config.draw().alias("draw"), word_count.alias("size")
    )
    doc_sizes, metrics = materialize_with_metrics(
        doc_sizes, "sizes", words=F.sum("size")
    )
    sources = doc_sizes.groupBy("source").agg(
        F.count("*").alias("count"), F.sum("size").alias("source_size")
    )
    targets = _allocate_word_budgets(
        sources, config, config.volume * (metrics["words"] or 0)
    )

    with_offsets = with_prefix_sums(
        doc_sizes.withColumn("queue", F.struct("source")),
        ["queue"],
        ["draw"],
        ahead="size",
    )
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        "size", F.greatest(F.lit(0), budget % epoch_size - F.col("ahead"))
    )
    sampled_words = (
        F.call_function("div", budget, epoch_size) * F.col("size") + partial_epoch_words
    )
    with_targets = salted_lookup_join(
        with_offsets, targets, ["source"], ["draw", "ahead"], counts=targets
    )
    return with_targets.select(
        *doc_sizes.columns, "source_size", "target", sampled_words.alias("taken")
    )


def _allocate_word_budgets(
    sources: DataFrame, config: MixConfig, total_words: float
) -> DataFrame:
    """Allocate `total_words` by weight, capped at each source's limit, as (source, count, source_size, target).

    Uses water-filling: sources saturate in order of limit / weight. For each source, assuming all earlier ones are
    saturated gives a number of words per unit weight for the rest. The maximum of these is the level that iterative
    redistribution would converge to.
    """
    weights = (
        config.weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = lookup_join(sources, weights, ["source"], "left").withColumn(
        "limit", F.col("source_size") * config.max_epochs
    )
    sources, metrics = materialize_with_metrics(
        sources, "sources", limit=F.sum(F.when(F.col("weight") > 0, F.col("limit")))
    )

    weighted_sources = sources.filter(F.col("weight") > 0).withColumn(
        "order", -F.col("limit") / F.col("weight")
    )
    running_totals = with_prefix_sums(
        weighted_sources,
        [],
        ["order", "source"],
        later_limits="limit",
        later_weights="weight",
    )
    saturated_words = (metrics["limit"] or 0) - F.col("later_limits") - F.col("limit")
    words_per_weight = running_totals.agg(
        F.max(
            (total_words - saturated_words) / (F.col("later_weights") + F.col("weight"))
        )
    ).first()[0]
    uncapped_budget = F.coalesce("weight", F.lit(0)) * float(words_per_weight or 0)
    return sources.select(
        "source",
        "count",
        "source_size",
        F.least("limit", uncapped_budget).cast("double").alias("target"),
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix from `plan_mix`, emitting one row with the columns of `docs` each time a document is sampled.

    The last copy of the document at a source's budget cutoff is truncated after its last sampled word. Rows with the
    same id, source and text are all represented by one of them.
    """
    passthrough = ColumnPassthrough(docs, "doc_id", "text", "source")
    allocations = (
        plan_mix(docs, config)
        .filter(F.col("taken") > 0)
        .select("draw", "size", "taken")
    )
    keyed_docs = passthrough.rows.withColumn("draw", config.draw()).dropDuplicates(
        ["draw"]
    )
    words_left = F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    words = F.split("text", f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})")
    truncated_text = F.array_join(
        F.slice(words, 1, F.col("words_left").cast("int")), ""
    )
    text = F.when(F.col("words_left") >= F.col("size"), F.col("text")).otherwise(
        truncated_text
    )
    return passthrough.restore(
        keyed_docs.join(allocations, "draw")
        .withColumn("words_left", words_left)
        .withColumn("text", text)
    )
