"""Exact deduplication by deterministic block ID assignment, using only DataFrame operations.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer ID (the
``name`` column). Adjacent pairs of IDs are then encoded the same way, level by level, until each
text is reduced to a single ID (Karp, Miller and Rosenberg, 1972). Two texts get the same final ID
at the same level if and only if they are equal. Hashes are used only for partitioning, so a
collision cannot merge different texts.

The texts are shuffled once. Each later level shuffles at most two thirds as many integers as the
previous one.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from swipelake.llm.rows import doc_id, pack_row, unpack_row, variant
from swipelake.llm.tasks import get_shuffle_partitions
from swipelake.scaling.lookup import join_null_safe, lookup_join
from swipelake.scaling.staging import (
    Staged,
    broadcast_if_small,
    discards_intermediates,
    stage,
)

BLOCK_BYTES = 1024

_ROW_KEY = ["doc_id", "variant"]
_CONTENT_KEY = ["level", "name"]
_MIN_ROWS_PER_SALT = 64
_SALTS_PER_PARTITION = 4
_ALIAS_BYTES = 24

# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest ID),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text, for reference only).

    Null text is treated as empty, and texts are never truncated. Duplicate rows are counted
    separately, and all rows tied for the smallest ID are marked ``kept``. A row with a null ID is
    kept only if every ID in its group is null. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    return _verdicts(docs, block_bytes).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return exactly one row per :func:`find_exact_duplicates` group, with columns unchanged."""
    duplicates_df = _verdicts(docs, block_bytes).filter("group_size > 1")
    keep_flags = stage(
        duplicates_df.select(*_ROW_KEY, *_CONTENT_KEY, "kept").distinct()
    )
    packed_df = pack_row(docs, doc_id(), variant())
    flagged_df = join_null_safe(packed_df, keep_flags.join_side(), _ROW_KEY, "left")
    canonical_df = flagged_df.filter("kept").dropDuplicates(_CONTENT_KEY)
    return unpack_row(flagged_df.filter("kept IS NULL").unionByName(canonical_df))


def _verdicts(docs: DataFrame, block_bytes: int) -> DataFrame:
    keyed_df = _assign_content_keys(docs, block_bytes).frame
    duplicate_groups = stage(
        keyed_df.groupBy(*_CONTENT_KEY)
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return lookup_join(
        keyed_df, duplicate_groups, _CONTENT_KEY, "left", "doc_id"
    ).withColumns(
        {
            "keep_id": keep_id,
            "group_size": coalesce("group_size", lit(1)),
            "kept": col("doc_id").eqNullSafe(keep_id),
        }
    )


@discards_intermediates
def _assign_content_keys(docs: DataFrame, block_bytes: int) -> Staged:
    """Return each row's key, text digest and content key (its final ``level`` and ``name``)."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    normalised = regexp_replace(
        coalesce("text", lit("")), _IRREGULAR_WHITESPACE, " "
    ).cast("binary")
    texts_df = docs.select(doc_id(), variant(), normalised.alias("bytes"))
    starts = sequence(lit(1), greatest(length("bytes"), lit(1)), lit(block_bytes))
    blocks = transform(starts, lambda start: substring("bytes", start, block_bytes))
    doc_hashes = stage(
        texts_df.select(
            *_ROW_KEY,
            sha2("bytes", 256).alias("text_sha256"),
            transform(blocks, lambda block: xxhash64(block)).alias("routes"),
        ),
        blocks=F.sum(size("routes")),
    )

    parts_df = texts_df.select(
        *_ROW_KEY,
        size(starts).alias("parts"),
        posexplode_outer(blocks).alias("place", "value"),
    ).withColumn("salts", _salts(doc_hashes, xxhash64("value")))
    levels, key_dfs = [], []
    while not levels or levels[-1].totals["unfinished"]:
        levels.append(_assign_sorted_ids(parts_df))
        encoded_df = _merge_salted_ids(levels[-1])
        finished_df = encoded_df.filter("parts = 1").withColumn(
            "level", lit(len(levels))
        )
        key_dfs.append(finished_df.select(*_ROW_KEY, *_CONTENT_KEY))
        parts_df = _pair_adjacent_parts(encoded_df.filter("parts > 1"))

    keys_df = reduce(DataFrame.unionByName, key_dfs).distinct()
    return stage(
        join_null_safe(doc_hashes.frame.drop("routes"), keys_df, _ROW_KEY, "inner")
    )


def _salts(doc_hashes: Staged, block_hash: Column) -> Column:
    """Return the number of salts for a block. At most four blocks per partition need salting."""
    num_buckets = _SALTS_PER_PARTITION * get_shuffle_partitions(
        doc_hashes.frame.sparkSession
    )
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, ceil((doc_hashes.totals["blocks"] or 0) / num_buckets)
    )
    counts_df = (
        doc_hashes.frame.select(explode("routes").alias("route"))
        .groupBy("route")
        .count()
    )
    hot_keys = {
        key: ceil(n / rows_per_salt)
        for key, n in counts_df.filter(col("count") > rows_per_salt).collect()
    }
    if not hot_keys:
        return lit(1)
    salt_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    return when(block_hash.isin(list(hot_keys)), salt_counts[block_hash]).otherwise(1)


def _assign_sorted_ids(parts_df: DataFrame) -> Staged:
    """Assign each ``value`` an ID: the sorted position of its first occurrence with the same salt.

    The position is independent of input row order, so a retried task produces the same IDs.
    Salted values are retained once per salt so that their IDs can be merged afterwards.
    """
    sort_cols = ["route", "salt", "value"]
    salt = pmod(F.hash(*_ROW_KEY, "place"), col("salts"))
    ranked_df = (
        parts_df.withColumns({"route": xxhash64("value"), "salt": salt})
        .repartition("route", "salt")
        .sortWithinPartitions(*sort_cols)
        .withColumn("rank", monotonically_increasing_id())
        .withColumn("name", F.min("rank").over(Window.partitionBy(*sort_cols)))
    )
    salted = when((col("salts") > 1) & (col("rank") == col("name")), col("value"))
    return stage(
        ranked_df.select(
            *_ROW_KEY, "parts", "place", "salts", "name", salted.alias("salted")
        ),
        unfinished=count_if(col("parts") > 1),
        aliases=count("salted"),
    )


def _merge_salted_ids(level: Staged) -> DataFrame:
    """Replace the per-salt IDs of each hot value with their minimum."""
    encoded_df = level.frame.drop("salted")
    if not level.totals["aliases"]:
        return encoded_df
    id_map_df = level.frame.filter("salted IS NOT NULL").select(
        "name", F.min("name").over(Window.partitionBy("salted")).alias("united")
    )
    id_map_df = broadcast_if_small(id_map_df, level.totals["aliases"] * _ALIAS_BYTES)
    return encoded_df.join(id_map_df, "name", "left").withColumn(
        "name", coalesce("united", "name")
    )


def _pair_adjacent_parts(encoded_df: DataFrame) -> DataFrame:
    """Pair adjacent IDs to build the parts of the next level.

    A pair is no more frequent than its rarer element, so the smaller salt count is sufficient.
    """

    def get_part_id(offset: int) -> Column:
        return F.max(when(col("place") % 2 == offset, col("name")).otherwise(-1))

    return encoded_df.groupBy(*_ROW_KEY, shiftright("place", 1).alias("place")).agg(
        shiftright(F.max("parts") + 1, 1).alias("parts"),
        struct(get_part_id(0).alias("left"), get_part_id(1).alias("right")).alias(
            "value"
        ),
        F.min("salts").alias("salts"),
    )
