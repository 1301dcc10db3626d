"""Link retweets to their original posts using the 'RT @name: ' marker and the quoted text prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    concat,
    explode,
    floor,
    left,
    length,
    lit,
    log2,
    lower,
    regexp_replace,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
    xxhash64,
)

from moodline.functions.text import retweet_quote, retweeted_account
from moodline.functions.times import HOUR, MICROS_PER_SECOND, shift
from moodline.operators.ordered import running_aggregates_as_of
from moodline.operators.rows import allow_skew_join
from moodline.operators.statuses import body

MAX_ORIGIN_AGE = 6 * HOUR

ORIGINAL_SCHEMA = (
    "seq bigint, id_str string, account string, text string, time timestamp"
)
RETWEET_SCHEMA = "seq bigint, account string, head_length int, head bigint, quote_length int, quote binary, time timestamp"
LINK_SCHEMA = "seq bigint, origin_seq bigint, origin_id string, delay_seconds bigint, origin_time timestamp, precedence bigint"
# Sort key for a retweet's candidate links. The highest is preferred: the latest post, then the one delivered first.
LINK_ORDER = ("origin_time", "precedence")


def select_originals(statuses: DataFrame) -> DataFrame:
    """Select the candidate originals: non-retweet statuses that have an author, a text and a time."""
    posts = statuses.filter(retweeted_account(body()).isNull()).select(
        "seq",
        "id_str",
        lower("user.screen_name").alias("account"),
        body().alias("text"),
        col("created_at").alias("time"),
    )
    return posts.dropna(subset=["account", "text", "time"])


def retweets(statuses: DataFrame) -> DataFrame:
    """Select the retweets, each with a digest of the retweeted account and the quoted text.

    A trailing ellipsis marks truncation and is stripped. ``head`` is a hash of the account and the quote's longest
    prefix whose length is a power of two.
    """
    quote_length = length("quoted")
    power_of_two = F.pow(lit(2), floor(log2(quote_length))).cast("int")
    return (
        statuses.withColumn("account", retweeted_account(body()))
        .filter(col("account").isNotNull())
        .withColumn("quoted", regexp_replace(retweet_quote(body()), r"…\z", ""))
        .withColumn("head_length", when(quote_length > 0, power_of_two).otherwise(0))
        .select(
            "seq",
            "account",
            "head_length",
            _prefix_hash(left("quoted", "head_length")).alias("head"),
            quote_length.alias("quote_length"),
            _digest(col("quoted")).alias("quote"),
            col("created_at").alias("time"),
        )
    )


def link_to_originals(
    retweets: DataFrame, originals: DataFrame, max_age: int = MAX_ORIGIN_AGE
) -> DataFrame:
    """Link each retweet to the retweeted account's latest post, at most ``max_age`` old, that starts with the quote.

    Retweets are never joined directly to posts, which would be quadratic for a heavily retweeted account. Instead,
    each post is hashed at the few ``head_length`` values found in its author's retweets. Where a hash matches, the
    post emits a candidate prefix per ``quote_length`` of that hash, and a running maximum finds each quote's latest
    candidate.
    """

    def explode_prefix_lengths(
        posts: DataFrame, join_key: str, length_col: str
    ) -> DataFrame:
        lengths_by_key = retweets.groupBy(join_key).agg(
            collect_set(length_col).alias(length_col)
        )
        return posts.join(allow_skew_join(lengths_by_key), join_key).withColumn(
            length_col, explode(length_col)
        )

    hashed_prefixes = explode_prefix_lengths(
        originals, "account", "head_length"
    ).withColumn("head", _prefix_hash(left("text", "head_length")))
    candidates = explode_prefix_lengths(hashed_prefixes, "head", "quote_length").select(
        _digest(left("text", "quote_length")).alias("quote"),
        "time",
        struct("time", bitwise_not("seq").alias("precedence"), "seq", "id_str").alias(
            "origin"
        ),
    )
    latest_matches = running_aggregates_as_of(
        candidates, retweets, ["quote"], {"origin": F.max}, bucket_seconds=HOUR
    )
    recent_matches = latest_matches.filter(
        col("origin.time") >= shift("time", -max_age)
    )
    delay = floor(
        (unix_micros("time") - unix_micros("origin.time")) / MICROS_PER_SECOND
    )
    return retweets.join(recent_matches, ["quote", "time"], "left").select(
        "seq",
        col("origin.seq").alias("origin_seq"),
        col("origin.id_str").alias("origin_id"),
        delay.alias("delay_seconds"),
        col("origin.time").alias("origin_time"),
        col("origin.precedence"),
    )


def _prefix_hash(prefix: Column) -> Column:
    return xxhash64("account", prefix)


def _digest(quote: Column) -> Column:
    return unhex(sha2(concat("account", lit(" "), quote), 256))
