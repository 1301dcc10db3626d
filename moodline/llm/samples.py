"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, log2, map_from_arrays, pmod, xxhash64

from moodline.llm.rows import deduplicate_by_key

_DIGEST_BITS = 53
_BUCKETS_PER_BIT = 16


class LabelledTextSampler:
    """Sample the ``label`` and ``text`` rows with the lowest hashes. Within a label, selection depends only on the text.

    Sorting a label's texts would move them all into one task. Instead, hashes are counted in log-scale buckets (the
    ``grade`` column), each a few per cent wider than the previous one, and sampling filters on the bucket.
    """

    def __init__(self, examples_df: DataFrame, max_labels: int):
        digest = xxhash64("text", "label")
        bucket = floor(log2(pmod(digest, 1 << _DIGEST_BITS) + 1) * _BUCKETS_PER_BIT)
        self._graded = examples_df.withColumns({"digest": digest, "grade": bucket})
        histogram_df = (
            self._graded.select("label", "grade", "digest")
            .distinct()
            .groupBy("label", "grade")
            .count()
        )
        self._counts = defaultdict(dict)
        for label, bucket, count in sorted(
            histogram_df.take(max_labels * (_DIGEST_BITS * _BUCKETS_PER_BIT + 1) + 1)
        ):
            self._counts[label][bucket] = count
        if len(self._counts) > max_labels:
            raise ValueError(f"There are more than {max_labels} different labels.")
        self.labels = set(self._counts)

    def sample(self, per_label: int) -> DataFrame:
        """Return distinct texts and their ``digest`` from each label's lowest buckets, up to ``per_label`` rows.

        A label's lowest bucket is always included, even if it exceeds the limit.
        """

        def find_cutoff_bucket(counts: dict[int, int]) -> int:
            eligible_buckets = (
                bucket
                for bucket, total in zip(counts, accumulate(counts.values()))
                if total <= per_label
            )
            return max(eligible_buckets, default=min(counts))

        cutoff_by_label = map_from_arrays(
            lit(list(self._counts)),
            lit(list(map(find_cutoff_bucket, self._counts.values()))),
        )
        return deduplicate_by_key(
            self._graded.filter(col("grade") <= cutoff_by_label[col("label")]), "digest"
        )
