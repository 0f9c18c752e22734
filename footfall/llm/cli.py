"""CLI for the corpus operators. Tables are Parquet, and the output path must not already exist."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import chat, licences, lm_scoring, mixing, pii, warc
from footfall.llm.decontamination import ContaminationRule, drop_contaminated
from footfall.llm.licence_rules import CATEGORIES
from footfall.llm.pii_examples import generate_synthetic_examples
from footfall.llm.quality import drop_low_quality
from footfall.llm.simhash import SimHashConfig, drop_near_duplicates
from footfall.llm.token_files import write_token_files
from footfall.llm.tokenizing import TextEncoder
from footfall.plans.scratch import release_scratch
from footfall.sources.files import require_path_absent
from footfall.sources.tables import write_parquet

# A command handler returns the DataFrame to write, or None if it writes its own output.
_Command = Callable[[SparkSession, Namespace], DataFrame | None]

_COMMANDS: dict[str, tuple[_Command, dict[str, dict[str, Any]]]] = {}


def _command(name: str, **options: dict[str, Any]) -> Callable[[_Command], _Command]:
    """Register a subcommand that takes an input, an output and the given options."""

    def register(handler: _Command) -> _Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _parse_weight(text: str) -> tuple[str, float]:
    value, _, weight = text.rpartition("=")
    return value, float(weight)


@_command(
    "filter-quality",
    host={"default": "source", "help": "the column that names the host"},
)
def _run_filter_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop short or repetitive documents, and all documents from low-quality hosts."""
    return drop_low_quality(spark.read.parquet(args.input), host=args.host)


@_command("deduplicate", bits={"type": int, "default": SimHashConfig.max_distance})
def _run_deduplicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove near-duplicates by SimHash Hamming distance, keeping one document per cluster."""
    return drop_near_duplicates(
        spark.read.parquet(args.input), SimHashConfig(max_distance=args.bits)
    )


@_command(
    "decontaminate",
    benchmark={"required": True, "help": "table of item_id, text"},
    window={"type": int, "default": ContaminationRule.window_words},
    containment={"type": float, "default": ContaminationRule.min_containment},
)
def _run_decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents that quote benchmark items."""
    docs = spark.read.parquet(args.input)
    benchmark = spark.read.parquet(args.benchmark)
    rule = ContaminationRule(args.window, min_containment=args.containment)
    return drop_contaminated(docs, benchmark, rule)


@_command(
    "redact",
    labelled={"help": "table of text, spans to learn from; else made-up examples"},
)
def _run_redact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace PII and credentials with placeholders."""
    examples = (
        spark.read.parquet(args.labelled)
        if args.labelled
        else generate_synthetic_examples(spark)
    )
    return pii.redact_pii(spark.read.parquet(args.input), pii.train_pii_model(examples))


@_command(
    "licences", keep={"nargs": "+", "choices": [*CATEGORIES, licences.UNKNOWN, "none"]}
)
def _run_licences(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the licences of each document, or filter documents by licence category."""
    docs = spark.read.parquet(args.input)
    return (
        licences.filter_by_licence_category(docs, args.keep)
        if args.keep
        else licences.scan_licences(docs)
    )


@_command(
    "count-ngrams", order={"type": int, "default": lm_scoring.StupidBackoff.order}
)
def _run_count_ngrams(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the n-gram counts of a corpus as a model."""
    return lm_scoring.count_ngrams(spark.read.parquet(args.input), args.order)


@_command(
    "score",
    counts={"help": "the result of count-ngrams; else the other documents are counted"},
    order={"type": int, "default": lm_scoring.StupidBackoff.order},
)
def _run_score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each document's score and perplexity under an n-gram model."""
    counts = spark.read.parquet(args.counts) if args.counts else None
    model = lm_scoring.StupidBackoff(args.order)
    return lm_scoring.score_documents(spark.read.parquet(args.input), model, counts)


@_command(
    "mix",
    weights={
        "nargs": "+",
        "type": _parse_weight,
        "required": True,
        "metavar": "VALUE=WEIGHT",
    },
    by={"default": "source"},
    share={
        "type": float,
        "default": 1.0,
        "help": "words to take, as a multiple of all words",
    },
    max_copies={"type": int, "default": 3},
)
def _run_mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Downsample and upsample documents so a column's values match the target weights."""
    weights = {args.by: mixing.fixed_weights(dict(args.weights))}
    return mixing.mix(
        spark.read.parquet(args.input), weights, args.share, args.max_copies
    )


@_command(
    "tokenize", tokenizer={"required": True}, end_id={"type": int, "required": True}
)
def _run_tokenize(spark: SparkSession, args: Namespace) -> None:
    """Write the documents as shards of token ids."""
    encoder = TextEncoder(args.tokenizer, args.end_id, plain_specials=True)
    write_token_files(spark.read.parquet(args.input), args.output, encoder)


@_command(
    "format-chats",
    learn_to_stop={"action": "store_true"},
    whole={"action": "store_true"},
)
def _run_format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert an event log, or a table of final turns, into transcripts with loss masks."""
    df = spark.read.parquet(args.input)
    events = (
        df if {"seq", "kind"} <= set(df.columns) else chat.convert_turns_to_events(df)
    )
    formatter = chat.format_whole_chats if args.whole else chat.format_chats
    return formatter(events, learn_to_stop=args.learn_to_stop)


@_command("write-warc")
def _run_write_warc(spark: SparkSession, args: Namespace) -> None:
    """Write a table of pages as WARC files."""
    warc.write_warc(spark.read.parquet(args.input), args.output)


@_command("read-warc", skip_damaged={"action": "store_true"})
def _run_read_warc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a directory of WARC files into a table of records."""
    return warc.read_warc(spark, args.input, skip_damaged=args.skip_damaged)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Pass the parsed arguments to ``execute``."""
    parser = ArgumentParser("footfall.llm", description="Prepare text for training.")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input")
        subparser.add_argument("output", help="where to write; must not exist")
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    return parser


def execute(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command."""
    require_path_absent(spark, args.output)
    if (result := args.run(spark, args)) is not None:
        write_parquet(result, args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session, then release its scratch space."""
    args = build_parser().parse_args(argv)
    builder = SparkSession.builder.appName("footfall.llm").config(
        "spark.ui.enabled", False
    )
    with builder.getOrCreate() as spark:
        try:
            execute(spark, args)
        finally:
            release_scratch(spark)
