"""Streaming job that links retweets to their original posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.times import shift
from moodline.operators import retweets
from moodline.operators.rows import (
    isin_pushdown_filter,
    cached,
    get_covering_periods,
    allow_skew_join,
)
from moodline.sources.store import KeyedTable
from moodline.streaming.batches import Batch, start_batches


class OriginLinker:
    """Maintains a table linking retweets to original posts, regardless of which arrives first.

    Each batch's retweets are matched against all stored originals in their time range, and its originals against the
    stored retweets. The table keeps the best link per retweet, so batch order and replays do not affect the result.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/checkpoint"
        table_options = {
            "key": ["seq"],
            "order": ["time"],
            "dated_by": "time",
            "clustered_by": ["account"],
        }
        self._originals = KeyedTable(
            spark, f"{folder}/originals", retweets.ORIGINAL_SCHEMA, **table_options
        )
        self._retweets = KeyedTable(
            spark, f"{folder}/retweets", retweets.RETWEET_SCHEMA, **table_options
        )
        self._links = KeyedTable(
            spark, f"{folder}/links", retweets.LINK_SCHEMA, ["seq"], retweets.LINK_ORDER
        )

    def start(
        self, statuses: DataFrame, interval: float | None = None
    ) -> StreamingQuery:
        return start_batches(statuses, self._link, self._checkpoint, interval)

    def read(self) -> DataFrame:
        return self._links.read().drop(*retweets.LINK_ORDER)

    def possible_origins(self, retweets_df: DataFrame) -> DataFrame:
        """Return stored originals in the retweets' lookback periods, skipping pages without a retweeted account."""
        lookback_periods = get_covering_periods(
            retweets_df, shift("time", -retweets.MAX_ORIGIN_AGE), shift("time", 1)
        )
        return self._originals.history(lookback_periods).filter(
            isin_pushdown_filter("account", retweets_df.select("account"))
        )

    def _link(self, batch: Batch) -> None:
        with cached(retweets.select_originals(batch.rows)) as originals_df, cached(
            retweets.retweets(batch.rows)
        ) as retweets_df:
            self._originals.upsert(originals_df)
            self._links.upsert(
                retweets.link_to_originals(
                    retweets_df, self.possible_origins(retweets_df)
                )
            )
            if batch.number > 0:
                self._relink_earlier_retweets(originals_df)
            self._retweets.upsert(retweets_df)
        batch.tidy([self._originals, self._retweets, self._links])

    def _relink_earlier_retweets(self, originals_df: DataFrame) -> None:
        lookahead_periods = get_covering_periods(
            originals_df, "time", shift("time", retweets.MAX_ORIGIN_AGE + 1)
        )
        authors = allow_skew_join(originals_df.select("account").distinct())
        stored_retweets = self._retweets.history(lookahead_periods).filter(
            isin_pushdown_filter("account", authors)
        )
        candidate_retweets = self._retweets.settle(
            stored_retweets.join(authors, "account", "left_semi")
        )
        self._links.upsert(
            retweets.link_to_originals(candidate_retweets, originals_df).filter(
                col("origin_seq").isNotNull()
            )
        )
