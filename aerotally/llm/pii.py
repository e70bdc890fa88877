"""Pseudonymize personal data using only built-in DataFrame functions.

Each distinct entity in the corpus maps to one surrogate, so all of its mentions stay consistent.
Surrogates are unique and never collide with a real entity in the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm import entities
from aerotally.llm.surrogates import match_mention_format, surrogate
from aerotally.llm.tables import settle
from aerotally.operators.combine import union_by_name
from aerotally.operators.skew import get_shuffle_partitions, skewed_join
from aerotally.sources.scratch import release

# The first candidate rarely collides, so only later passes generate more than one per entity.
_CANDIDATES_PER_PASS = 8
_FORMAT_PRESERVING_PASSES = 5
_MAX_PASSES = 64
_ENTITY_KEY = ["kind", "value"]


def replace_personal_data(docs: DataFrame, *, key: bytes | None = None) -> DataFrame:
    """Replace PII in ``text`` and add a ``replacements`` column, keeping all rows and columns.

    Covers email addresses, phone, card, account and social security numbers, IPv4 addresses,
    secrets and person names. If a full name appears in a text, standalone occurrences of its parts
    are also replaced. ``replacements`` lists the ``kind`` and ``surrogate`` of each replacement in
    order; the original values are not returned.

    Surrogates are derived from the secret ``key``. It defaults to a digest of all entities, which
    is deterministic and can only be reproduced by someone who has every entity. A surrogate exceeds
    the original format only if several passes fail to find an unused candidate.

    IDs are ignored, so null IDs and duplicate rows are kept. Null, empty and PII-free texts pass
    through unchanged without a shuffle. An existing ``replacements`` column is overwritten.
    """
    docs = docs.drop("replacements").withColumn("text", F.col("text").cast("string"))
    has_pii = entities.contains_pii(F.col("text"))
    pii_docs = settle(_split_at_mentions(docs.where(has_pii)))
    mentions = settle(_parse_mentions(pii_docs))
    surrogate_table = _build_surrogate_table(
        _distinct_entities(pii_docs, mentions), key
    )

    formatted = match_mention_format(
        F.col("kind"), F.col("surrogate"), F.col("spelled")
    ).alias("surrogate")
    replacement = F.struct("index", "kind", "lead", formatted)
    replacements = skewed_join(mentions, surrogate_table, _ENTITY_KEY).groupBy("digest")
    replacements = replacements.agg(
        F.sort_array(F.collect_list(replacement)).alias("swaps")
    )
    rewritten = _reassemble_text(
        skewed_join(pii_docs.select("digest", "row", "gaps"), replacements, "digest")
    )
    empty_array = F.array().cast(rewritten.schema["replacements"].dataType)
    return (
        docs.where(~has_pii)
        .withColumn("replacements", empty_array)
        .unionByName(rewritten)
    )


def _split_at_mentions(docs: DataFrame) -> DataFrame:
    """Split each text into ``mentions`` and surrounding ``gaps``; ``row`` holds the other data."""
    text, names = F.col("text"), F.col("names")
    with_names = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("row"),
        text,
        entities.extract_name_tokens(text).alias("names"),
    )
    pattern = entities.build_mention_pattern(names)
    return with_names.select(
        "row",
        names,
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.regexp_extract_all(text, pattern, 0).alias("mentions"),
        F.split(text, pattern).alias("gaps"),
    )


def _parse_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return one row per mention in each distinct text, with its normalized entity."""
    kind, mention = F.col("kind"), F.col("mention")
    return (
        pii_docs.select("digest", F.posexplode("mentions").alias("index", "mention"))
        .distinct()
        .withColumn("kind", entities.classify_mention(mention))
        .withColumn("lead", entities.extract_preserved_prefix(kind, mention))
        .withColumn(
            "spelled", F.substring(mention, F.length("lead") + 1, F.length(mention))
        )
        .withColumn("value", entities.normalize_entity(kind, F.col("spelled")))
        .drop("mention")
    )


def _distinct_entities(pii_docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return each distinct ``kind`` and ``value`` with its ``role`` (most frequent, for names)."""
    role_counts = (
        pii_docs.select(F.inline("names"))
        .groupBy("value", F.col("kind").alias("role"))
        .count()
    )
    priority = F.struct(F.col("role") != "given_name", "count", "role")
    roles = role_counts.groupBy("value").agg(F.max_by("role", priority).alias("role"))
    entities_df = mentions.select(*_ENTITY_KEY).distinct()
    entities_df = entities_df.join(
        roles.withColumn("kind", F.lit("name")), _ENTITY_KEY, "left"
    )
    return settle(entities_df.withColumn("role", F.coalesce("role", "kind")))


def _build_surrogate_table(entities_df: DataFrame, key: bytes | None) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``kind`` and ``value``.

    Each pass generates candidates for the unassigned entities and proposes the first one that is
    neither a real value nor already assigned. Collisions are resolved by lowest seed.
    """
    secret = _key_subquery(entities_df, key)
    remaining = entities_df.count()
    reserved = [entities_df.select("kind", F.col("value").alias("surrogate"))]
    pending, assigned = entities_df, []
    for pass_index in range(_MAX_PASSES):
        candidates = settle(_generate_candidates(pending, secret, pass_index))
        available = candidates.join(
            union_by_name(reserved), ["kind", "surrogate"], "left_anti"
        )
        first_candidate = F.min_by(F.struct("surrogate", "seed"), "draw").alias("first")
        proposals = (
            available.groupBy(*_ENTITY_KEY)
            .agg(first_candidate)
            .select(*_ENTITY_KEY, "first.*")
        )
        lowest_seed_value = F.min_by("value", "seed").alias("value")
        assigned.append(
            settle(proposals.groupBy("kind", "surrogate").agg(lowest_seed_value))
        )
        release(candidates)
        reserved.append(assigned[-1].select("kind", "surrogate"))
        pending = entities_df.join(union_by_name(assigned), _ENTITY_KEY, "left_anti")
        if not (remaining := remaining - assigned[-1].count()):
            release(entities_df)
            return union_by_name(assigned)
    raise ValueError(
        "the corpus holds so many values of one kind that no surrogates are left"
    )


def _generate_candidates(
    pending: DataFrame, secret: Column, pass_index: int
) -> DataFrame:
    """Generate one pass of candidates per entity, with ``draw``, ``seed`` and ``surrogate``."""
    last_draw = pass_index * _CANDIDATES_PER_PASS
    draws = F.sequence(
        F.lit(max(last_draw - _CANDIDATES_PER_PASS + 1, 0)), F.lit(last_draw)
    )
    message = F.concat_ws(":", "kind", "draw", "value").cast("binary")
    seed = F.sha2(
        F.concat(secret, F.unhex(F.sha2(F.concat(secret, message), 256))), 256
    )
    extra_length = F.lit(max(pass_index + 1 - _FORMAT_PRESERVING_PASSES, 0))
    # Entity rows are small but CPU-heavy, so size-based partitioning would yield too few tasks.
    return (
        pending.repartition(get_shuffle_partitions(pending.sparkSession), *_ENTITY_KEY)
        .select(*_ENTITY_KEY, "role", F.explode(draws).alias("draw"))
        .withColumn("seed", seed)
        .withColumn(
            "surrogate",
            surrogate(F.col("role"), F.col("value"), F.col("seed"), extra_length),
        )
    )


def _key_subquery(entities_df: DataFrame, key: bytes | None) -> Column:
    """Return the key as a scalar subquery, since a literal would leak into plans and logs."""
    if key is None:
        digest = F.sha2(F.concat_ws(":", *_ENTITY_KEY), 256)
        digest_parts = (
            F.conv(F.substring(digest, 1 + 15 * n, 15), 16, 10).cast("long")
            for n in range(4)
        )
        key = repr(
            tuple(entities_df.agg(*map(F.bit_xor, digest_parts)).first())
        ).encode()
    return entities_df.sparkSession.sql(
        "VALUES (:secret)", args={"secret": bytes(key)}
    ).scalar()


def _reassemble_text(df: DataFrame) -> DataFrame:
    """Rebuild the text of each ``row`` by interleaving its ``gaps`` and ``swaps``."""

    def append_replacement(gap: Column, replacement: Column) -> Column:
        return F.concat_ws("", gap, replacement["lead"], replacement["surrogate"])

    row = F.col("row").withField(
        "text", F.array_join(F.zip_with("gaps", "swaps", append_replacement), "")
    )
    replacements = F.transform(
        "swaps", lambda replacement: replacement.dropFields("index", "lead")
    )
    rewritten = df.select(row.alias("row"), replacements.alias("replacements"))
    return rewritten.select("row.*", "replacements")
