"""Corpus-wide aggregation over high-cardinality keys (about one per word), shuffling only a few bytes per key.

Exploding a corpus into one row per word, grouping, and joining the result back shuffles ten times the corpus size.
Instead, documents are hash-partitioned into small shards. Each shard pre-aggregates its keys and emits one packed
request row per key range. Responses preserve request order, so they need neither keys nor document ids. A hot key
that occurs in every document therefore costs one entry per shard, and its documents are never collected in one group.

With millions of shards and as many key ranges, each request row would hold a single key. Requests are then routed
through relays, in two hops that each fan out by the square root of the shard count: about 5,000 rows per shard at
100 TB. A relay is the size of a shard and aggregates again, so the same bound applies to a hot key's entries in its range.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from spokeline.llm.arrays import changes, packed, unpack_binary_column
from spokeline.llm.tasks import ship_library

SHARD_BYTES = 4 << 20
REQUEST_SCHEMA = "shard int, bucket long, routes binary, tags binary, values binary"

_RESPONSE_SCHEMA = "census string, shard int, bucket long, values binary"
_BYTES_PER_ROW = 16
_ROUTE_DTYPE = np.uint16


class ShardedCorpus:
    """Rows with `doc_id` and `text`, hash-partitioned into `count` shards of about `shard_bytes` of text.

    The hash includes the id and the input partition, so duplicate texts and even duplicate rows spread over many
    shards. Shards are distributed evenly across tasks, and all passes over them within one job reuse a single shuffle.
    """

    def __init__(self, rows: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        spark = rows.sparkSession
        ship_library(spark)
        text_bytes = (
            rows.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
        )
        self.count = text_bytes // shard_bytes + spark.sparkContext.defaultParallelism
        self._tasks = min(
            self.count, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        shard_id = F.pmod(
            F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(self.count)
        ).cast("int")
        self._groups = self._by_shard(rows.withColumn("shard", shard_id))

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each shard."""
        return self._groups.applyInArrow(lambda shard: func(shard), schema)

    def apply_with(
        self,
        responses_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each shard, cogrouped with the responses to its requests."""
        return self._groups.cogroup(self._by_shard(responses_df)).applyInArrow(
            lambda shard, responses: func(shard, responses), schema
        )

    def _by_shard(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self._tasks, "shard").groupBy("shard")


@dataclass(frozen=True)
class Census:
    """Aggregates values by 64-bit hash key across all shards.

    A key's high bits select one of the `buckets`. There are as many buckets as shards, so they are similar in size.
    Within a bucket, a key is identified only by its tag, a secondary hash. The collision rate is the ratio of keys per
    bucket to possible tags, regardless of corpus size. Above `fan_out` buckets, relays are used; results are the same.
    """

    name: str
    buckets: int
    combine: np.ufunc
    tag_type: type
    value_type: type
    fan_out: int = 1 << 15

    @property
    def _span(self) -> int:
        """The number of shards a relay serves, and of consecutive buckets it forwards their requests to."""
        return 1 if self.buckets <= self.fan_out else isqrt(self.buckets - 1) + 1

    def questions(
        self, shard: pa.Table, keys: np.ndarray, tags: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        """Pre-aggregate a shard's values by key into `REQUEST_SCHEMA` rows. Runs on executors."""
        order, group_starts = _sort_and_group_keys(keys)
        distinct_idx = order[group_starts]
        buckets = ((keys[distinct_idx] >> 32) * np.uint64(self.buckets) >> 32).view(
            np.int64
        )
        tags = tags[distinct_idx].astype(self.tag_type)
        values = self._combined(values[order], group_starts)
        return _build_requests(shard["shard"][0], buckets, tags, values, self._span)

    def answers(self, requests_df: DataFrame) -> DataFrame:
        """Aggregate the requests from all shards and return the responses."""
        if self._span == 1:
            return self._answered(requests_df)
        relay_id = (
            F.col("shard") - F.col("shard") % self._span + F.col("bucket")
        ).cast("int")
        relays = (
            requests_df.withColumn("relay", relay_id)
            .repartition("relay")
            .groupBy("relay")
        )
        grouped_responses = self._answered(
            relays.applyInArrow(
                lambda requests: self._pass_on(requests), REQUEST_SCHEMA
            )
        ).groupBy("shard")
        return relays.cogroup(grouped_responses).applyInArrow(
            lambda requests, responses: self._pass_back(requests, responses),
            _RESPONSE_SCHEMA,
        )

    def read(self, responses: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide aggregates for a shard's requested `keys`, given in any order. Runs on executors."""
        census_responses = responses.filter(
            pc.equal(responses["census"], self.name)
        ).sort_by("bucket")
        values, _ = unpack_binary_column(census_responses["values"], self.value_type)
        order, group_starts = _sort_and_group_keys(keys)
        if len(group_starts) != len(values):
            raise RuntimeError(
                "The documents changed between two passes; store them first"
            )
        return _spread(values, order, group_starts)

    def _answered(self, requests_df: DataFrame) -> DataFrame:
        return requests_df.groupBy("bucket").applyInArrow(
            lambda bucket: self._answer(bucket), _RESPONSE_SCHEMA
        )

    def _answer(self, bucket: pa.Table) -> pa.Table:
        tags, _ = unpack_binary_column(bucket["tags"], self.tag_type)
        values, _ = unpack_binary_column(bucket["values"], self.value_type)
        order, group_starts = _sort_and_group_keys(tags)
        return self._replies(
            bucket,
            _spread(self._combined(values[order], group_starts), order, group_starts),
        )

    def _pass_on(self, requests: pa.Table) -> pa.Table:
        """Merge a relay's requests by key and forward each key once, using the relay id as the shard id."""
        routes, tags, order, group_starts = self._relayed_keys(requests)
        values, _ = unpack_binary_column(requests["values"], self.value_type)
        buckets = requests["bucket"][0].as_py() * self._span + routes.astype(np.int64)
        return _build_requests(
            requests["relay"][0],
            buckets,
            tags,
            self._combined(values[order], group_starts),
            span=1,
        )

    def _pass_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        _, _, order, group_starts = self._relayed_keys(requests)
        values, _ = unpack_binary_column(
            responses.sort_by("bucket")["values"], self.value_type
        )
        return self._replies(requests, _spread(values, order, group_starts))

    def _relayed_keys(
        self, requests: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted routes and tags of a relay's distinct keys, plus the sort order and group start offsets."""
        routes, _ = unpack_binary_column(requests["routes"], _ROUTE_DTYPE)
        tags, _ = unpack_binary_column(requests["tags"], self.tag_type)
        order = np.lexsort((tags, routes))
        group_starts = np.flatnonzero(changes(routes[order]) | changes(tags[order]))
        return (
            routes[order[group_starts]],
            tags[order[group_starts]],
            order,
            group_starts,
        )

    def _replies(self, requests: pa.Table, values: np.ndarray) -> pa.Table:
        """Pack the per-key `values` into one response row per request row."""
        _, offsets = unpack_binary_column(requests["tags"], self.tag_type)
        return pa.table(
            {
                "census": pa.repeat(self.name, requests.num_rows),
                "shard": requests["shard"],
                "bucket": requests["bucket"],
                "values": packed(values, offsets),
            }
        )

    def _combined(self, values: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
        """Aggregate each group, saturating at the maximum of `value_type`."""
        aggregates = self.combine.reduceat(values.astype(np.int64), group_starts)
        return np.minimum(aggregates, np.iinfo(self.value_type).max).astype(
            self.value_type
        )


def _build_requests(
    requester_id: pa.Scalar,
    buckets: np.ndarray,
    tags: np.ndarray,
    values: np.ndarray,
    span: int,
) -> pa.Table:
    """Build one `REQUEST_SCHEMA` row per `span` of the sorted `buckets`. A route is a bucket's offset in its span."""
    span_ids = buckets // span
    starts = np.flatnonzero(changes(span_ids))
    offsets = np.append(starts, len(buckets))
    routes = (
        packed((buckets % span).astype(_ROUTE_DTYPE), offsets)
        if span > 1
        else pa.nulls(len(starts), pa.binary())
    )
    return pa.table(
        {
            "shard": pa.repeat(requester_id, len(starts)),
            "bucket": span_ids[starts],
            "routes": routes,
            "tags": packed(tags, offsets),
            "values": packed(values, offsets),
        }
    )


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys` and the start offset of each group of equal keys in that order."""
    order = np.argsort(keys)
    return order, np.flatnonzero(changes(keys[order]))


def _spread(
    group_values: np.ndarray, order: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    expanded = np.empty(len(order), group_values.dtype)
    expanded[order] = np.repeat(group_values, np.diff(group_starts, append=len(order)))
    return expanded
