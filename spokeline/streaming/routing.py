"""Route a mixed topic of trip and winner messages into one table per schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from spokeline.functions.payloads import (
    is_object,
    parse_json_fields,
    extract_top_level_json,
)
from spokeline.functions.times import utc_day
from spokeline.operators.records import decode_messages, evaluate_once
from spokeline.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    TEXT_BIKE_TRIP_SCHEMA,
    TRIP_COLUMNS,
    WINNER_MESSAGE_SCHEMA,
    select_fields,
    build_schema,
)
from spokeline.session import cached
from spokeline.sources.batches import AppendTable, BatchId
from spokeline.sources.topics import Topic
from spokeline.sources.winners import rejects_table
from spokeline.streaming.runs import StreamRun


class Routes(NamedTuple):
    """The three output tables. Every message is written to exactly one."""

    trips: AppendTable
    winners: AppendTable
    rejects: AppendTable

    @classmethod
    def under(cls, spark: SparkSession, base_path: str) -> Routes:
        """Return the output tables, each stored in a subfolder of `base_path`."""
        metadata_fields = select_fields(MESSAGE_SCHEMA, *MESSAGE_ORDER)
        return cls(
            AppendTable(
                spark,
                f"{base_path}/trips",
                StructType([*metadata_fields, *TEXT_BIKE_TRIP_SCHEMA]),
            ),
            AppendTable(
                spark,
                f"{base_path}/winners",
                StructType([*metadata_fields, *WINNER_MESSAGE_SCHEMA]),
            ),
            rejects_table(spark, f"{base_path}/rejects"),
        )


def route_messages(topic: Topic, routes: Routes, run: StreamRun) -> bool:
    """Route JSON objects with a max_date key to winners, others with any trip column to trips, and reject the rest.

    A key counts as present even if its value is null. Each output tracks its committed batches, so a retry after
    a failure between the three writes performs only the missing ones.
    """
    # Parsing as variants distinguishes null values from missing keys.
    routing_schema = build_schema(
        **dict.fromkeys(["max_date", *TRIP_COLUMNS], VariantType())
    )
    members, route = F.col("members"), F.col("route")
    route_expr = (
        F.when(~is_object(members), "not_object")
        .when(members["max_date"].isNotNull(), "winner")
        .when(F.coalesce(*(members[name] for name in TRIP_COLUMNS)).isNotNull(), "trip")
        .otherwise("unknown_schema")
    )

    def write_batch(routed: DataFrame, batch_id: BatchId) -> None:
        with cached(routed):
            routes.trips.append(
                decode_messages(routed.filter(route == "trip"), TEXT_BIKE_TRIP_SCHEMA),
                batch_id,
            )
            routes.winners.append(
                decode_messages(
                    routed.filter(route == "winner"), WINNER_MESSAGE_SCHEMA
                ),
                batch_id,
            )
            routes.rejects.append(
                routed.filter(~route.isin("trip", "winner")).withColumn(
                    "reason", route
                ),
                batch_id,
            )

    parsed = evaluate_once(
        run.messages(topic),
        "members",
        parse_json_fields(extract_top_level_json("payload"), routing_schema),
    )
    return run.for_each_batch(
        parsed.select(*MESSAGE_SCHEMA.names, route_expr.alias("route")), write_batch
    )


def routed_messages(routes: Routes) -> DataFrame:
    """Return one row per routed message with its partition, offset, route, record date and bike ID."""
    trips = routes.trips.read().withColumns(
        {"route": F.lit("trip"), "record_date": utc_day("start_date")}
    )
    winners = routes.winners.read().withColumns(
        {
            "route": F.lit("winner"),
            "record_date": F.col("max_date"),
            "bike_id": F.col("bike_id").cast("string"),
        }
    )
    rejects = routes.rejects.read().withColumn("route", F.lit("reject"))
    combined = trips.unionByName(winners, allowMissingColumns=True).unionByName(
        rejects, allowMissingColumns=True
    )
    return combined.select(*MESSAGE_POSITION, "route", "record_date", "bike_id")
