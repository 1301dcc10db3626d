"""Join and deduplication helpers for DataFrames that may have arbitrary columns and duplicate rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, pmod, row_number, struct, xxhash64

from moodline.operators.rows import allow_skew_join

_SALT_BUCKETS = 1024


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents even with null or duplicate ids."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("digest"))


def content_hash(df: DataFrame) -> Column:
    """Hash all columns that Spark can hash, for use as a deterministic tiebreaker."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(
        *(col("`" + name.replace("`", "``") + "`") for name in hashable_cols)
    )


def with_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given struct fields to ``df`` as top-level columns."""
    temp_col = unused_column_name(df, "record")
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def left_join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, salt: Column | None = None
) -> DataFrame:
    """Left join the value columns of ``lookup_df``, which must have one row per ``key``. Unmatched rows get nulls.

    Spark splits skewed partitions when it detects them. Pass a ``salt`` that varies within a key to spread hot keys
    up front. Each lookup row is then replicated only to the salt buckets that its key actually uses.
    """
    value_cols = [name for name in lookup_df.columns if name != "key"]
    join_col = unused_column_name(df, "key")
    match_col = unused_column_name(df, "found")
    lookup_df = lookup_df.select("key", struct(*value_cols).alias("found"))
    if salt is not None:
        key = struct(
            key.alias("key"), pmod(xxhash64(salt), _SALT_BUCKETS).alias("salt")
        )
        salted_keys_df = (
            df.select(key.alias("salted"))
            .distinct()
            .withColumn("key", col("salted.key"))
        )
        lookup_df = salted_keys_df.join(lookup_df, "key").select("salted", "found")
    joined_df = df.withColumn(join_col, key).join(
        allow_skew_join(lookup_df.toDF(join_col, match_col)), join_col, "left"
    )
    return joined_df.withColumns(
        {name: col(match_col)[name] for name in value_cols}
    ).drop(join_col, match_col)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, chosen deterministically. Each task reduces a hot key to one row before the shuffle."""
    rank_col = unused_column_name(df, "rank")
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(content_hash(df)))
    )
    return ranked_df.filter(col(rank_col) == 1).drop(rank_col)


def select_rows_by_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Deduplicate ``df`` by key and inner join it to the first column of ``keys_df``, appending the other columns."""
    join_col = unused_column_name(df, "key")
    # If the key types differed, even in nullability, the join would shuffle the rows a second time.
    keyed_df = df.withColumn(join_col, key.cast(keys_df.schema[0].dataType))
    return (
        deduplicate_by_key(keyed_df, join_col)
        .join(keys_df.toDF(join_col, *keys_df.columns[1:]), join_col)
        .drop(join_col)
    )
