"""Load the sentiment model's word lists from tables, a lexicon file or the built-in defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, get, split

from moodline import schemas
from moodline.functions.payloads import parse_decimal
from moodline.operators.sentiment import Scorer
from moodline.sources import english
from moodline.sources.tables import read_table

_BUILT_IN_TABLES = {
    "lexicon": english.LEXICON,
    "rule_words": english.RULE_WORDS,
    "emoji_names": english.EMOJI_NAMES,
}


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon from a ``.parquet`` table or a text file in the standard ``token<TAB>valence`` format.

    In text files, extra fields are ignored and the valences of duplicate tokens are averaged.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.LEXICON_SCHEMA).parquet(path)
    fields = split("value", "\t")
    entries = spark.read.text(path).select(
        fields[0].alias("token"), parse_decimal(get(fields, 1)).alias("valence")
    )
    return entries.dropna().groupBy("token").agg(avg("valence").alias("valence"))


def load_scorer(
    spark: SparkSession,
    data_dir: str | None = None,
    special_cases: bool = False,
    lexicon_file: str | None = None,
) -> Scorer:
    """Build a scorer from the ``lexicon``, ``rule_words`` and ``emoji_names`` tables in ``data_dir``.

    Without ``data_dir``, the built-in lists are used. ``lexicon_file`` overrides the lexicon in either case.
    """

    def load_word_list(name: str) -> DataFrame:
        if data_dir is None:
            return spark.createDataFrame(
                _BUILT_IN_TABLES[name], schemas.TABLE_SCHEMAS[name]
            )
        return read_table(spark, data_dir, name)

    lexicon = (
        read_lexicon_file(spark, lexicon_file)
        if lexicon_file
        else load_word_list("lexicon")
    )
    return Scorer(
        lexicon,
        load_word_list("rule_words"),
        load_word_list("emoji_names"),
        special_cases,
    )
