"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

# Disable broadcast joins and AQE so that Spark does not mitigate key skew automatically.
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate `num_words` words of random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mi", "né", "ru", "sha", "to", "vü", "ben", "dor")
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )


def edge_case_docs(long_words: int = 30_000) -> list[Doc]:
    """Return documents covering nulls, blanks, duplicate rows and ids, extreme ids, unusual characters and long text."""
    passage = generate_text(1, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, passage),
        (4, passage),
        (4, generate_text(2, 70)),
        (None, passage),
        (None, generate_text(3, 60)),
        (None, None),
        (5, passage.upper()),
        (6, passage.replace(" ", " \n")),
        (7, "one"),
        (8, "ONE "),
        (9, "😀 世界   x\x00y \x1c İstanbul ΟΔΟΣ é <|endoftext|> " + "w" * 500),
        (-(2**63), generate_text(4, 55)),
        (2**63 - 2, generate_text(4, 55)),
        (10, generate_text(5, long_words)),
    ]


def table(spark: SparkSession, docs: Iterable[Doc], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs."""
    docs = list(docs)
    ids = pa.array([doc[0] for doc in docs], pa.int64())
    texts = pa.array([doc[1] for doc in docs], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus one whose name needs quoting."""
    names = (
        "hash content row_no count best kept keep_id group_size size shard row_key group class node draw taken weight "
        "score label quality entities mentions gaps kind part place start ids _key _probe _other_0 _range a.b`c"
    )
    return df.select("*", *(F.lit("mine").alias(name) for name in names.split()))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples, preserving duplicate counts."""
    return Counter(tuple(row[name] for name in columns) for row in df.collect())


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def id_rank(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id


def brute_force_components(
    docs: Sequence[Doc], is_linked: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the smallest id in each row's connected component, using an all-pairs comparison."""
    labels = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if labels[i] != labels[j] and is_linked(i, j):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    return [
        min(
            (doc[0] for doc, label in zip(docs, labels) if label == component),
            key=id_rank,
        )
        for component in labels
    ]


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = row_multiset(
        df.withColumn("task", F.spark_partition_id()), "task"
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the executed plan sends rows to Python workers."""
    return bool(re.search("EvalPython|InArrow|InPandas", final_plan(df)))
