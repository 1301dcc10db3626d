"""Author analytics: the most active accounts per trend and the audience overlap between trends."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    desc,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from moodline.functions.scores import count_and_units, mean_of_units
from moodline.operators.rows import allow_skew_join, top_per_group
from moodline.sources.folders import materialize

_TAGS_PER_MASK = 32
_TAGS_PER_SHARD = 100_000


def top_authors(posts: DataFrame, count: int = 10) -> DataFrame:
    """Return each tag's most active accounts, their share of its posts, and its mean score excluding each account."""
    # Count each post under its author, if any, and under a null user_id that represents the tag total. This yields
    # both ranks and totals in a single pass over the authors.
    is_total = col("user_id").isNull()
    total_key = lit(None)
    grouping_keys = when(is_total, array(total_key)).otherwise(
        array("user_id", total_key)
    )
    exploded = posts.filter(col("tag").isNotNull()).withColumn(
        "user_id", explode(grouping_keys)
    )
    authors = (
        exploded.groupBy("tag", "user_id")
        .agg(*count_and_units("posts"))
        .withColumn("is_total", is_total)
    )
    top_rows = top_per_group(
        authors, ["tag", "is_total"], [desc("posts"), "user_id"], count
    )
    tag_window = Window.partitionBy("tag")
    totals = {
        f"all_{name}": F.max(when(is_total, col(name))).over(tag_window)
        for name in ("posts", "units")
    }
    ranked = top_rows.withColumns(totals).filter(~is_total)
    return ranked.select(
        "tag",
        "rank",
        "user_id",
        "posts",
        (col("posts") / col("all_posts")).alias("share"),
        mean_of_units(col("units"), col("posts")).alias("mean_score"),
        mean_of_units(
            col("all_units") - col("units"), col("all_posts") - col("posts")
        ).alias("mean_without"),
    )


def audience_overlap(posts: DataFrame) -> DataFrame:
    """Return the shared account count and Jaccard similarity for each pair of tags with an account in common.

    Tag pairs are never enumerated per account. Each account's tags are encoded as bitmasks, and each tag sums the bits
    of its accounts' masks, so only the result pairs and self-pairs exist as rows. Repeated posts under a tag set the
    same bit, so the input does not need to be deduplicated first.
    """
    memberships = materialize(
        posts.filter(col("user_id").isNotNull()).select("tag", "user_id"), "audiences"
    )
    tags = materialize(
        _assign_tag_bits(memberships.groupBy("tag").agg(F.count("*").alias("posts"))),
        "tag-numbers",
    )
    pairs = materialize(
        _count_shared_accounts(memberships.join(tags, "tag")), "shared-accounts"
    )
    # A tag's overlap with itself is its audience size.
    self_pairs = pairs.filter(col("number_a") == col("number_b")).join(
        tags, col("number_a") == _tag_index("mask_id", "bit")
    )
    audience_sizes = allow_skew_join(self_pairs.select("number_a", "tag", "shared"))
    return (
        pairs.filter(col("number_a") < col("number_b"))
        .join(audience_sizes.toDF("number_a", "tag_a", "audience_a"), "number_a")
        .join(audience_sizes.toDF("number_b", "tag_b", "audience_b"), "number_b")
        .select(
            least("tag_a", "tag_b").alias("tag_a"),
            greatest("tag_a", "tag_b").alias("tag_b"),
            "shared",
            (
                col("shared") / (col("audience_a") + col("audience_b") - col("shared"))
            ).alias("jaccard"),
        )
    )


def _assign_tag_bits(tags: DataFrame) -> DataFrame:
    """Assign each tag a ``mask_id`` and ``bit``. Popular tags share masks, so most accounts need only a few."""
    num_shards = max(1, math.ceil(tags.count() / _TAGS_PER_SHARD))
    sharded = tags.withColumn("shard", pmod(xxhash64("tag"), lit(num_shards)))
    index_in_shard = (
        row_number().over(Window.partitionBy("shard").orderBy(desc("posts"), "tag")) - 1
    )
    mask_id = floor(index_in_shard / _TAGS_PER_MASK) * num_shards + col("shard")
    return sharded.select(
        "tag", mask_id.alias("mask_id"), (index_in_shard % _TAGS_PER_MASK).alias("bit")
    )


def _tag_index(mask_id_col: str, bit_col: str) -> Column:
    return col(mask_id_col) * _TAGS_PER_MASK + col(bit_col)


def _count_shared_accounts(memberships: DataFrame) -> DataFrame:
    """Count the accounts shared by each pair of tag indices with ``number_a <= number_b``."""
    masks = memberships.groupBy("user_id", "mask_id").agg(
        bit_or(expr("shiftleft(1L, bit)")).alias("mask")
    )
    # The masks also encode each account's tags, so both sides of the self-join can reuse one shuffle. That requires
    # identical plans, so apply the null filter explicitly: Spark would infer it for only one side.
    masks = materialize(masks, "tag-masks").filter(col("mask").isNotNull())
    bit_totals = array(
        *(
            F.sum(shiftright("b.mask", bit).bitwiseAND(1))
            for bit in range(_TAGS_PER_MASK)
        )
    )
    return (
        masks.alias("a")
        .join(masks.alias("b"), "user_id")
        .filter(col("a.mask_id") <= col("b.mask_id"))
        .withColumn("bit", explode(sequence(lit(0), lit(_TAGS_PER_MASK - 1))))
        .filter(getbit("a.mask", "bit") == 1)
        .groupBy(_tag_index("a.mask_id", "bit").alias("number_a"), "b.mask_id")
        .agg(bit_totals.alias("totals"))
        .select("number_a", "mask_id", posexplode("totals").alias("bit", "shared"))
        .select("number_a", _tag_index("mask_id", "bit").alias("number_b"), "shared")
        .filter((col("shared") > 0) & (col("number_a") <= col("number_b")))
    )
