"""Field and type discovery for schemaless JSON topics."""

from __future__ import annotations

import json
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.payloads import payload_text

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_JSON_SEGMENT_PATTERN = re.compile(
    r"""[\[\]{}]|(?:"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++)++""", re.DOTALL
)


def _count_path_types(json_text: Column) -> Column:
    """Count each (json_path, kind) in a JSON document, using a UDF because no built-in traverses arbitrary depth.

    The helpers are nested so that they are serialized with the UDF and executors don't need this package installed.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not standard JSON")

    def parse_segments(segments: list[str], children: list[object]) -> object:
        """Parse `segments`, replacing NaN placeholders with `children`. Extra NaNs are from the input and rejected."""
        children.reverse()
        return json.loads(
            "".join(segments),
            parse_int=float,
            parse_constant=lambda token: (
                children.pop() if children else reject_constant(token)
            ),
        )

    def parse_iteratively(document: str) -> object:
        """Parse each container as it closes, using an explicit stack to avoid the recursion limit."""
        stack = [([], [])]
        for segment in _JSON_SEGMENT_PATTERN.findall(document):
            if segment in ("[", "{"):
                stack.append(([], []))
            stack[-1][0].append(segment)
            if segment in ("]", "}") and len(stack) > 1:
                value = parse_segments(*stack.pop())
                stack[-1][0].append(" NaN ")
                stack[-1][1].append(value)
        return parse_segments(*stack[-1])

    def parse(document: str) -> object:
        try:
            return parse_segments([document], [])
        except RecursionError:
            return parse_iteratively(document)

    def count_values(document: str | None) -> list[tuple[bytes, str, int]]:
        try:
            pending = [("$", parse(document or ""))]
        except ValueError:
            return [(b"$", "invalid", 1)]
        counts = Counter()
        while pending:
            path, value = pending.pop()
            counts[path, _JSON_TYPE_NAMES[type(value)]] += 1
            if isinstance(value, dict):
                pending.extend(
                    (f"{path}/{key}", member) for key, member in value.items()
                )
            elif isinstance(value, list):
                pending.extend((f"{path}[]", element) for element in value)
        # A key may contain an escaped lone surrogate, which cannot be encoded as UTF-8.
        return [
            (path.encode(errors="replace"), json_type, count)
            for (path, json_type), count in counts.items()
        ]

    @F.pandas_udf("array<struct<json_path: binary, kind: string, occurrences: bigint>>")
    def count_values_udf(documents: pd.Series) -> pd.Series:
        return documents.map(count_values)

    return count_values_udf(json_text)


def discover_fields(messages: DataFrame) -> DataFrame:
    """Return the occurrence count, message count and first and last seen times for each JSON path and type.

    The root path is "$"; object members append "/key" and array elements append "[]". Malformed JSON is counted
    as kind "invalid" at "$".
    """
    path_counts = messages.select(
        "sent_at", F.inline_outer(_count_path_types(payload_text("payload")))
    )
    return path_counts.groupBy(
        F.col("json_path").cast("string").alias("json_path"), "kind"
    ).agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("messages"),
        F.min("sent_at").alias("first_seen"),
        F.max("sent_at").alias("last_seen"),
    )
