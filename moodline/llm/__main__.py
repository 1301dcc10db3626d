"""Run a corpus preparation step or report and save the result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from moodline.llm import commands, queries
from moodline.llm.mixing import BLOCK_WORDS
from moodline.session import build_session


def weighted_source(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


_OPTIONS = {
    "--input": dict(required=True, help="folder of the input tables"),
    "--documents": dict(required=True, help="Parquet table with doc_id and text"),
    "--output": dict(required=True, help="new folder for the result"),
    "--model": dict(required=True, help="folder of the saved model"),
    "--labels": dict(required=True, help="Parquet table with doc_id and toxic"),
    "--benchmark": dict(required=True, help="Parquet table with item_id and text"),
    "--languages": dict(
        nargs="+", help="languages to keep (default all that the model knows)"
    ),
    "--min-score": dict(
        type=float,
        default=queries.MIN_LANGUAGE_SCORE,
        help="least confidence (default %(default)s)",
    ),
    "--toxic-from": dict(
        type=float,
        default=queries.TOXICITY_THRESHOLD,
        help="least score that goes (default %(default)s)",
    ),
    "--licenses": dict(required=True, nargs="+", help="labels such as gpl or cc-by-nc"),
    "--shingle-words": dict(
        type=int,
        default=queries.SHINGLE_WORDS,
        help="words in a shingle (default %(default)s)",
    ),
    "--max-bits": dict(
        type=int,
        default=queries.MAX_BIT_DISTANCE,
        help="bits that may differ (default %(default)s)",
    ),
    "--min-bytes": dict(
        type=int,
        default=queries.REPEAT_BYTES,
        help="shortest repeat (default %(default)s)",
    ),
    "--window": dict(
        type=int,
        default=queries.BENCHMARK_WINDOW,
        help="words that make a hit (default %(default)s)",
    ),
    "--cut": dict(action="store_true", help="keep every document and cut out the hits"),
    "--secret-file": dict(
        required=True, type=Path, help="local file that holds the secret"
    ),
    "--weights": dict(
        required=True,
        nargs="+",
        type=weighted_source,
        help="source=weight; others give nothing",
    ),
    "--budget": dict(
        type=float,
        default=1.0,
        help="size of the mix, in corpora (default %(default)s)",
    ),
    "--max-epochs": dict(
        type=float,
        default=queries.MAX_EPOCHS,
        help="most uses of a source (default %(default)s)",
    ),
    "--block-words": dict(
        type=int, default=BLOCK_WORDS, help="words in a block (default %(default)s)"
    ),
    "--seed": dict(
        type=int, default=0, help="decides the shuffle (default %(default)s)"
    ),
    "--as-blocks": dict(
        action="store_true", help="write the blocks instead of whole documents"
    ),
    "--shards": dict(
        type=int,
        default=len(queries.SHARD_WEIGHTS),
        help="number of shards (default %(default)s)",
    ),
}
_COMMAND_OPTIONS = {
    commands.learn_languages: (),
    commands.keep_languages: ("--model", "--languages", "--min-score"),
    commands.learn_toxicity: ("--labels",),
    commands.drop_toxic: ("--model", "--toxic-from"),
    commands.drop_licensed: ("--licenses",),
    commands.drop_near_copies: ("--shingle-words", "--max-bits"),
    commands.remove_repeats: ("--min-bytes",),
    commands.decontaminate: ("--benchmark", "--window", "--cut"),
    commands.pseudonymize: ("--secret-file",),
    commands.mix: (
        "--weights",
        "--budget",
        "--max-epochs",
        "--block-words",
        "--seed",
        "--as-blocks",
    ),
    commands.shard: ("--shards",),
}


def build_parser() -> ArgumentParser:
    functions = (
        function for _, function in inspect.getmembers(queries, inspect.isfunction)
    )
    reports = {
        function: ("--input",)
        for function in functions
        if function.__module__ == queries.__name__
    }
    steps = {
        step: ("--documents", *options) for step, options in _COMMAND_OPTIONS.items()
    }
    parser = ArgumentParser(prog="moodline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, options in (steps | reports).items():
        subparser = subparsers.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in (*options, "--output"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or build_session()
    if args.action in _COMMAND_OPTIONS:
        args.action(spark.read.parquet(args.documents), args)
    else:
        args.action(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
