"""Run one corpus operator on a Parquet table. Existing output is never overwritten."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from reelbasket.llm import (
    chat,
    decontamination,
    mixing,
    periodic_runs,
    personal_data,
    quality,
    secret_scan,
    sharding,
    simhash,
    spelling,
    token_counts,
    token_files,
    toxicity,
)
from reelbasket.runtime.reporting import logger, report
from reelbasket.runtime.session import build_session
from reelbasket.runtime.staging import reclaiming_staged_tables
from reelbasket.sources.tables import write_parquet

# Returns the rows to store, unless it writes its own output.
Command = Callable[[DataFrame, Namespace], DataFrame | None]

_ARGUMENT_HELP = {
    "input": "a Parquet table of documents, or of turns",
    "benchmark": "a Parquet table of item_id and text",
    "labels": "a Parquet table of doc_id and toxic",
    "model": "a file written by train-toxicity",
    "tokenizer": "a .json or .model vocabulary file",
    "output": "a path that does not exist yet",
}


def filter_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that are normal for their language and source."""
    return quality.drop_low_quality(docs, args.fence)


def dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, max_distance=args.max_distance)


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    return decontamination.decontaminate(
        docs, docs.sparkSession.read.parquet(args.benchmark)
    )


def mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Repeat or leave out documents until the named sources have their weights."""
    return mixing.mix_documents(
        docs, mixing.Recipe(dict(args.weights), args.budget, args.max_epochs)
    )


def redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mask personal data, and list where it stood."""
    return personal_data.find_personal_data(docs, redact=True)


def redact_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mask passwords, keys and other random tokens, and list where they stood."""
    cutoffs = secret_scan.fit_cutoffs(docs, args.false_discoveries)
    return secret_scan.find_secrets(docs, cutoffs, redact=True)


def collapse_runs(docs: DataFrame, args: Namespace) -> DataFrame:
    """Cut passages that repeat back to back down to one copy, and list them."""
    rule = periodic_runs.RunRule(args.min_length, args.min_repeats)
    return periodic_runs.collapse_periodic_runs(docs, rule)


def group_spellings(docs: DataFrame, args: Namespace) -> DataFrame:
    """List every word with the far more frequent spelling that it is a variant of."""
    words = spelling.extract_word_occurrences(docs, args.letters, args.min_length)
    return spelling.group_spelling_variants(
        words, args.min_length, args.min_count, args.dominance
    )


def train_toxicity(docs: DataFrame, args: Namespace) -> None:
    """Learn a toxicity model from labelled documents."""
    spark = docs.sparkSession
    toxicity.train_toxicity_model(docs, spark.read.parquet(args.labels)).save(
        spark, args.output
    )


def score_toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score every document, and locate its toxic passages."""
    return toxicity.ToxicityModel.load(docs.sparkSession, args.model).score(docs)


def count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Count the bytes and tokens of every document."""
    return token_counts.count_tokens(docs, args.tokenizer)


def pack_tokens(docs: DataFrame, args: Namespace) -> None:
    """Write the documents as files of bit-packed token ids."""
    token_files.write_token_files(docs, args.output, args.tokenizer, args.end_id)


def shard(docs: DataFrame, args: Namespace) -> None:
    """Write shards of nearly equal size that keep copies and linked documents together."""
    links = docs.sparkSession.read.parquet(args.links) if args.links else None
    sharding.write_shards(
        docs, sharding.assign_shards(docs, args.shards, links), args.output
    )


def format_chats(turns: DataFrame, args: Namespace) -> DataFrame:
    """Repair the roles of every conversation and render it as ChatML."""
    return chat.format_chats(turns)


def source_weight(setting: str) -> tuple[str, float]:
    source, weight = setting.rsplit("=", 1)
    return source, float(weight)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reelbasket.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *arguments: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        for argument in ("input", *arguments, "output"):
            options.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return options

    options = add(filter_quality)
    options.add_argument(
        "--fence", type=float, default=18.0, help="in widths of the tail"
    )
    add(dedup).add_argument(
        "--max-distance", type=int, default=4, help="in differing bits"
    )
    add(decontaminate, "benchmark")
    options = add(mix)
    options.add_argument(
        "weights", nargs="+", type=source_weight, metavar="SOURCE=WEIGHT"
    )
    options.add_argument(
        "--budget", type=float, default=1.0, help="as a multiple of the corpus"
    )
    options.add_argument(
        "--max-epochs", type=float, default=2.0, help="passes over one source"
    )
    add(redact)
    options = add(redact_secrets)
    options.add_argument(
        "--false-discoveries", type=float, default=0.05, help="as a share"
    )
    options = add(collapse_runs)
    options.add_argument("--min-length", type=int, default=24, help="in words")
    options.add_argument(
        "--min-repeats", type=int, default=3, help="copies of the period"
    )
    options = add(group_spellings)
    options.add_argument(
        "--letters", default=spelling.LATIN_LETTERS, help="a character class"
    )
    options.add_argument("--min-length", type=int, default=7, help="in code points")
    options.add_argument(
        "--min-count", type=int, default=2, help="occurrences in the corpus"
    )
    options.add_argument(
        "--dominance", type=int, default=10, help="of a form over its variants"
    )
    add(train_toxicity, "labels")
    add(score_toxicity, "model")
    add(count_tokens, "tokenizer")
    options = add(pack_tokens, "tokenizer")
    options.add_argument(
        "--end-id", type=int, required=True, help="appended to each document"
    )
    options = add(shard)
    options.add_argument("--shards", type=int, required=True)
    options.add_argument("--links", help="a Parquet table of doc_id and linked_id")
    add(format_chats)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(master=args.master)
    with reclaiming_staged_tables(spark):
        result = args.command(spark.read.parquet(args.input), args)
        if result is not None:
            n_rows = write_parquet(result, args.output)
            report(args.command.__name__, {"n_rows": n_rows, "path": args.output})
