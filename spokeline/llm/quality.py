"""A quality classifier: fitted on a bounded sample of the labelled documents, and applied to all. See `subwords`."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import (
    ColumnPassthrough,
    row_key,
    stored,
    texts,
    text_or_empty,
)
from spokeline.llm.subwords import SubwordModel, TrainingConfig
from spokeline.llm.tasks import chunk_batches, ship_library

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class SampleLimits:
    """At most `rows` whole texts with `total_bytes` together, none of which is longer than `text_bytes`."""

    rows: int = 4000
    total_bytes: int = 24 << 20
    text_bytes: int = 1 << 20


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleLimits = SampleLimits(),
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Learn from the texts of a `labelled_sample` what is good (1) or bad (0). Without examples, all scores are 0.5."""
    return _fit_on_executor(sample_labelled_docs(docs, labels, bounds), training)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, bounds: SampleLimits
) -> DataFrame:
    """Some texts with their `label` from `labels` (doc_id, quality) and a random `key`, drawn by a hash of the id.

    Only the sample is ever broadcast or brought to one machine. Rows without an id or a valid label are left out, as
    is an id with conflicting labels. Repeated rows count once.
    """
    valid = labels.filter(F.col("quality").cast("int").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    agreed = (
        valid.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("int")).alias("label"))
        .filter("label IN (0, 1)")
    )
    drawn = agreed.orderBy(F.xxhash64("doc_id")).limit(bounds.rows)

    sized = (
        texts(docs)
        .join(F.broadcast(drawn), "doc_id")
        .withColumn("size", F.octet_length("text"))
    )
    examples = stored(
        sized.filter(F.col("size") <= bounds.text_bytes)
        .distinct()
        .withColumn("key", row_key()),
        "sample",
    )
    first = examples.select("key", "size").orderBy("key").limit(bounds.rows).toArrow()
    fitting = (
        first["key"]
        .filter(np.cumsum(first["size"].to_numpy()) <= bounds.total_bytes)
        .to_pylist()
    )
    return examples.filter(F.col("key") <= F.lit(max(fitting, default=b""))).select(
        "key", "text", "label"
    )


def _fit_on_executor(sample: DataFrame, training: TrainingConfig) -> SubwordModel:
    """The sample's features take ten times its size, so only the fitted model comes back from the executor."""

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        model = SubwordModel.fit(
            rows["text"].combine_chunks(),
            rows["label"].to_numpy().astype(np.intp),
            2,
            training,
        )
        return pa.table(
            {"logits": [own.tobytes() for own in model.logits], "bias": model.bias}
        )

    ship_library(sample.sparkSession)
    classes = sample.groupBy().applyInArrow(fit, "logits binary, bias float").collect()
    if not classes:
        return SubwordModel(
            np.zeros((2, 1 << training.bucket_bits), np.float32), np.zeros(2)
        )
    logits = np.stack([np.frombuffer(row.logits, np.float32) for row in classes])
    return SubwordModel(logits, np.array([row.bias for row in classes]))


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """All rows and columns, with the probability that the whole text is good as `score`, replacing any such column.

    Only the text counts, so repeated rows and copies score alike. A null text gets the score of the empty text.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.Array) -> pa.Array:
        parts = chunk_batches([pa.record_batch({"text": batch})], _CHUNK_BYTES)
        return pa.array(
            np.concatenate(
                [[], *(shared.value.probabilities(part["text"])[1] for part in parts)]
            )
        )

    # Were the function known to be deterministic, a filter on the score would be given a second call of its own.
    return docs.withColumn(
        "score", F.arrow_udf(score, "double").asNondeterministic()(text_or_empty())
    )


def filter_by_quality_score(
    docs: DataFrame, model: SubwordModel, threshold: float
) -> DataFrame:
    """The rows that score `threshold` or more, with exactly the columns of `docs`."""
    carrier = ColumnPassthrough(docs, "text")
    return carrier.restore(
        score_quality(carrier.rows, model).filter(F.col("score") >= threshold)
    )
