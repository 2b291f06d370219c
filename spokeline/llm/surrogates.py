"""Pseudonymize personal data with keyed surrogates, so that texts stay realistic but identify nobody.

Within a corpus the mapping is one-to-one: all mentions of an entity get the same surrogate, each in its own format,
different entities get different surrogates, and no surrogate collides with a real entity in the corpus. Surrogates
are derived from an HMAC of the entity, so they can't be reversed by a dictionary attack without the key.

Dates of birth are the exception, since a large corpus contains every possible one. They are all shifted back by the
same key-derived offset, so one person's surrogate may be another's real date, and one known date reveals them all.

Everything runs in the JVM. Documents without entities are never shuffled.
"""

from __future__ import annotations

import hmac
from functools import reduce
from hashlib import sha512

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.errors import BadInputError
from spokeline.llm.corpus import ColumnPassthrough, stored, materialize_with_metrics
from spokeline.llm.entities import (
    canonicalize_mention,
    has_entities,
    classify_mention,
    build_mention_pattern,
)
from spokeline.llm.layouts import format_surrogate, interleave_text
from spokeline.llm.lookalikes import generate_surrogate
from spokeline.operators.salting import salted_lookup_join

_MOST_ATTEMPTS = 40
_MAX_DATE_SHIFT_DAYS = 364


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace entities in `text` with surrogates and add `entities`, the (kind, surrogate) of each mention in order.

    See the `entities` module for what is detected. All rows and columns are preserved, and texts without entities,
    including null or empty ones, are unchanged. Ids are ignored, and duplicate rows get identical results. Texts of
    any length are scanned in full, empty input gives empty output, and an existing `entities` column is overwritten.
    `docs` is read twice.

    Query plans expose values derived from `key`, and the intermediate tables contain the original entities: protect
    event logs like the key, and run the job in a `scratch_scope`.
    """
    passthrough = ColumnPassthrough(docs, "text")
    text = F.col("text")
    affected = passthrough.rows.filter(has_entities(text)).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    pattern = build_mention_pattern(text)
    split_cols = {
        "mentions": F.regexp_extract_all(text, pattern, 0),
        "gaps": F.split(text, pattern),
    }
    affected = stored(affected.withColumns(split_cols).drop("text"), "mentions")

    mentions = affected.select(
        "row_no", F.posexplode("mentions").alias("place", "mention")
    )
    mentions = mentions.withColumn("kind", classify_mention(F.col("mention")))
    mentions = mentions.withColumn(
        "entity", canonicalize_mention(F.col("mention"), F.col("kind"))
    )
    mapping = assign_surrogates(mentions.select("kind", "entity"), key)
    replaced = salted_lookup_join(
        mentions, mapping, ["kind", "entity"], ["row_no", "place"]
    )
    entity = F.struct(
        "kind",
        format_surrogate(F.col("surrogate"), F.col("mention"), F.col("kind")).alias(
            "surrogate"
        ),
    )
    sorted_entities = F.sort_array(
        F.collect_list(F.struct("place", entity.alias("entity")))
    )["entity"]
    rewritten = affected.join(
        replaced.groupBy("row_no").agg(sorted_entities.alias("entities")), "row_no"
    )
    rewritten = rewritten.withColumn(
        "text", interleave_text(F.col("gaps"), F.col("entities.surrogate"))
    )

    empty_entities = F.array().cast(rewritten.schema["entities"].dataType)
    unchanged = passthrough.rows.filter(~has_entities(text)).withColumn(
        "entities", empty_entities
    )
    return passthrough.restore(unchanged, "entities").union(
        passthrough.restore(rewritten, "entities")
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (kind, entity). Only dates of birth may match a real entity.

    Each attempt generates a candidate per unassigned entity. Candidates that match a real entity or an assigned
    surrogate are rejected, collisions between candidates go to the smallest entity, and the rest are retried.
    Fails if a fixed-length format has too few unused values for its entities.
    """
    entities, entity_metrics = materialize_with_metrics(entities.distinct(), "entities")
    assigned_dfs = [entities.withColumn("surrogate", F.col("entity")).limit(0)]
    remaining = entity_metrics["rows"]
    shift_days = (
        int.from_bytes(hmac.digest(key, b"birth_date", "sha256")) % _MAX_DATE_SHIFT_DAYS
        + 1
    )
    real_entities = entities.filter(F.col("kind") != "birth_date").select(
        "kind", "entity"
    )
    for attempt in range(_MOST_ATTEMPTS):
        assigned = reduce(DataFrame.unionByName, assigned_dfs)
        if not remaining:
            return assigned
        seed = hmac_sha256(key, F.concat_ws(":", F.lit(attempt), "kind", "entity"))
        candidates = entities.join(assigned, ["kind", "entity"], "anti").withColumn(
            "seed", seed
        )
        surrogate = generate_surrogate(
            F.col("entity"), F.col("kind"), F.col("seed"), attempt, shift_days
        )
        candidates = candidates.withColumn("surrogate", surrogate)
        reserved = assigned.select("kind", "surrogate").union(real_entities)
        grouped = (
            candidates.drop("seed")
            .unionByName(reserved, allowMissingColumns=True)
            .groupBy("kind", "surrogate")
        )
        selected = grouped.agg(
            F.min("entity").alias("entity"),
            F.every(F.col("entity").isNotNull()).alias("free"),
        )
        selected, selected_metrics = materialize_with_metrics(
            selected.filter("free").drop("free"), "surrogates"
        )
        assigned_dfs.append(selected)
        remaining -= selected_metrics["rows"]
    raise BadInputError(
        "Some entities have a format with too few unused values to give each its own surrogate"
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex HMAC of `message`, keyed with the SHA-512 digest of `key`, which fills exactly one block."""
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in sha512(key).digest()))
        for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def derive_key_from_corpus(docs: DataFrame) -> bytes:
    """Derive a key that can only be reproduced from all the original texts. It changes whenever any of them does."""
    digest = F.sha2("text", 256)
    digest_parts = (
        F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(28)")
        for start in (1, 17, 33, 49)
    )
    return repr(tuple(docs.agg(*map(F.sum, digest_parts)).first())).encode()
