"""Command-line interface with one subcommand per job and one for the predefined queries."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from footfall.functions.dates import REPORT_PERIOD, Period
from footfall.jobs import (
    graph_reports,
    graph_tables,
    pageview_reports,
    pageview_tables,
    training,
)
from footfall.jobs.backfill import PerFileViewsTable, backfill
from footfall.jobs.graph_reports import read_edges
from footfall.jobs.ranks import RankTable, ResumablePageRank
from footfall.jobs.spam_purge import purge_spam
from footfall.operators.graph.degrees import TOP_FOLLOWED
from footfall.operators.graph.pagerank import DAMPING, ITERATIONS
from footfall.operators.pageviews.series import POPULARITY_THRESHOLD
from footfall.plans.scratch import release_scratch
from footfall.queries import inputs
from footfall.queries.catalog import all_queries
from footfall.sources import tables, text
from footfall.sources.files import require_path_absent
from footfall.streaming import activity, followers, pageviews

_Command = Callable[[SparkSession, Namespace], None]

# Maps each streaming job name to its job class and source reader.
_STREAMS = {
    "pageview-report": (pageviews.LivePageviewReport, text.stream_log_folder),
    "hourly-traffic": (pageviews.LiveHourlyTraffic, text.stream_log_folder),
    "file-deliveries": (
        pageviews.LiveFileDeliveries,
        tables.LATE_PAGEVIEW_LINES.read_stream,
    ),
    "top-followed": (followers.LiveTopFollowed, text.stream_edge_lines),
    "follower-counts": (
        followers.LiveFollowerCounts,
        tables.FOLLOW_CHANGES.read_stream,
    ),
    "follow-bursts": (activity.LiveFollowBursts, tables.FOLLOW_CHANGES.read_stream),
    "follow-sessions": (activity.LiveFollowSessions, tables.FOLLOW_CHANGES.read_stream),
    "follow-backs": (activity.LiveFollowBacks, tables.FOLLOW_CHANGES.read_stream),
}

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "logs": {"help": "folder of hourly pageview logs"},
    "edges": {"help": "text files of follower<TAB>followee lines"},
    "rules": {"help": "Parquet table of cleaning rules"},
    "deliveries": {"help": "Parquet table of late log lines"},
    "changes": {"help": "Parquet table of follows and unfollows"},
    "labels": {"help": "Parquet table of spam verdicts"},
    "data_dir": {"help": "folder with the standard Parquet tables"},
    "inbox": {"help": "folder in which the stream's files arrive"},
    "output": {"help": "where to write; must not exist"},
    "table": {"help": "stored table to create or update"},
    "report": {"help": "stored report to create or issue again"},
    "state": {"help": "folder in which runs keep their progress and results"},
    "quarantine": {"help": "stored table for the rejected input"},
    "day": {"type": date.fromisoformat, "help": "the window's new last date"},
    "job": {"choices": list(_STREAMS)},
    "model": {"choices": ["forecast", "clusters", "spam", "recommender"]},
    "--start": {
        "type": date.fromisoformat,
        "default": REPORT_PERIOD.start,
        "help": "first date",
    },
    "--days": {
        "type": int,
        "default": REPORT_PERIOD.days,
        "help": "length of the series",
    },
    "--through": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last date to load",
    },
    "--threshold": {
        "type": int,
        "default": POPULARITY_THRESHOLD,
        "help": "views to exceed",
    },
    "--fraction": {"type": float, "default": 0.1, "help": "share of the articles"},
    "--strict": {"action": "store_true", "help": "fail on a malformed line"},
    "--format": {"choices": ["text", "parquet"], "default": "text"},
    "-k": {"type": int, "default": TOP_FOLLOWED, "help": "number of users"},
    "--iterations": {"type": int, "default": ITERATIONS},
    "--damping": {"type": float, "default": DAMPING},
    "--keep-all-vertices": {
        "action": "store_true",
        "help": "rank unfollowed users too",
    },
    "--num-vertices": {"type": int, "help": "use this in place of the number of users"},
    "--edges": {"help": "the edge list that follower-counts starts from"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, as in --every '1 minute'",
    },
}

_COMMANDS: dict[str, tuple[_Command, list[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[_Command], _Command]:
    """Register a subcommand. ``arguments`` are strings of space-separated ``_ARGUMENTS`` keys."""

    def register(handler: _Command) -> _Command:
        _COMMANDS[name] = handler, " ".join(arguments).split()
        return handler

    return register


@_command("pageview-report", "logs output", "--start --days --threshold --strict")
def _run_pageview_report(spark: SparkSession, args: Namespace) -> None:
    """Write the daily series of the popular articles as text."""
    pageview_reports.write_pageview_report(
        spark,
        args.logs,
        args.output,
        period=Period(args.start, args.days),
        threshold=args.threshold,
        strict=args.strict,
    )


@_command("title-completions", "logs output", "--start --days")
def _run_title_completions(spark: SparkSession, args: Namespace) -> None:
    """Write the lookup table for title autocompletion."""
    period = Period(args.start, args.days)
    pageview_reports.write_title_completions(
        spark, args.logs, args.output, period=period
    )


@_command("site-reports", "logs rules output", "--start --days --threshold")
def _run_site_reports(spark: SparkSession, args: Namespace) -> None:
    """Write one report on popular articles per set of cleaning rules."""
    pageview_reports.write_rule_set_reports(
        text.read_log_folder(spark, args.logs),
        tables.FILTER_RULES.read_path(spark, args.rules),
        args.output,
        Period(args.start, args.days),
        args.threshold,
    )


@_command("roll-report", "logs state day", "--days --threshold")
def _run_rolling_report(spark: SparkSession, args: Namespace) -> None:
    """Advance a rolling report by one day, or initialize it with the window ending on that day."""
    lines = text.read_log_folder(spark, args.logs)
    report = pageview_reports.RollingReport(spark, args.state, threshold=args.threshold)
    if not report.series.exists():
        report.start(lines, Period(args.day, args.days).shifted(1 - args.days))
    report.add_day(lines, args.day)


@_command("audit-filters", "logs quarantine", "--start --days")
def _run_audit_filters(spark: SparkSession, args: Namespace) -> None:
    """Print how many lines each cleaning rule removes, and quarantine those lines."""
    lines = text.read_log_folder(spark, args.logs)
    pageview_tables.audit_filters(
        lines, args.quarantine, Period(args.start, args.days)
    ).show()


@_command("sample-titles", "logs output", "--fraction --start --days")
def _run_sample_titles(spark: SparkSession, args: Namespace) -> None:
    """Write the log lines for a deterministic sample of articles."""
    lines = text.read_log_folder(spark, args.logs)
    period = Period(args.start, args.days)
    pageview_tables.write_title_sample(lines, args.output, args.fraction, period)


@_command("load-hourly", "logs table quarantine")
def _run_load_hourly(spark: SparkSession, args: Namespace) -> None:
    """Load the logs of all sites into a typed hourly table."""
    lines = text.read_log_folder(spark, args.logs)
    pageview_tables.load_hourly_table(lines, args.table, args.quarantine)


@_command("load-daily", "logs table", "--through")
def _run_load_daily(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load missing dates into the daily article views table."""
    lines = text.read_log_folder(spark, args.logs)
    for day in pageview_tables.load_daily_views(lines, args.table, args.through):
        print(day)


@_command("backfill", "logs deliveries table report", "--start --days --threshold")
def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving log files into the views table and publish the corrected report."""
    views_table = PerFileViewsTable(spark, args.table)
    if not views_table.table.exists():
        views_table.load(text.read_log_folder(spark, args.logs))
    deliveries = tables.LATE_PAGEVIEW_LINES.read_path(spark, args.deliveries)
    backfill(
        views_table,
        deliveries,
        args.report,
        Period(args.start, args.days),
        args.threshold,
    )


@_command("graph-summary", "edges")
def _run_graph_summary(spark: SparkSession, args: Namespace) -> None:
    """Print the vertex count and the distinct edge count."""
    for name, value in (
        graph_reports.summarise_graph(spark, args.edges).first().asDict().items()
    ):
        print(f"{name}={value}")


@_command("top-followed", "edges output", "--format -k --strict")
def _run_top_followed(spark: SparkSession, args: Namespace) -> None:
    """Write the most-followed users as text or Parquet."""
    write = {
        "text": graph_reports.write_top_followed_text,
        "parquet": graph_reports.write_top_followed_parquet,
    }[args.format]
    write(spark, args.edges, args.output, k=args.k, strict=args.strict)


@_command(
    "pagerank",
    "edges output",
    "--iterations --damping --keep-all-vertices --num-vertices --strict",
)
def _run_pagerank(spark: SparkSession, args: Namespace) -> None:
    """Write the users' PageRank as text."""
    graph_reports.write_pagerank(
        spark,
        args.edges,
        args.output,
        iterations=args.iterations,
        damping=args.damping,
        keep_all_vertices=args.keep_all_vertices,
        num_vertices=args.num_vertices,
        strict=args.strict,
    )


@_command("resume-pagerank", "edges state output", "--iterations --strict")
def _run_resume_pagerank(spark: SparkSession, args: Namespace) -> None:
    """Like pagerank, but checkpoint every iteration and resume from the latest checkpoint."""
    edges = read_edges(spark, args.edges, strict=args.strict)
    ResumablePageRank(spark, args.state).finish(edges, args.output, args.iterations)


@_command("refresh-ranks", "edges changes table")
def _run_refresh_ranks(spark: SparkSession, args: Namespace) -> None:
    """Refresh stored ranks after follow changes, initializing them from the edge list if needed."""
    edges = read_edges(spark, args.edges)
    ranks = RankTable(spark, args.table)
    if not ranks.table.exists():
        ranks.compute(edges)
    ranks.refresh(edges, tables.FOLLOW_CHANGES.read_path(spark, args.changes))


@_command("load-edges", "edges table quarantine")
def _run_load_edges(spark: SparkSession, args: Namespace) -> None:
    """Load an edge list into a table of weighted edges."""
    lines = text.read_edge_lines(spark, args.edges)
    graph_tables.load_edge_table(lines, args.table, args.quarantine)


@_command("purge-spam", "edges labels output")
def _run_purge_spam(spark: SparkSession, args: Namespace) -> None:
    """Split an edge list into retained and spam edges, and write the ranking changes."""
    labels = tables.ACCOUNT_LABELS.read_path(spark, args.labels)
    ranking_changes = purge_spam(spark, args.edges, labels, args.output)
    tables.write_parquet(ranking_changes, f"{args.output}/standings")


@_command("number-users", "edges output")
def _run_index_users(spark: SparkSession, args: Namespace) -> None:
    """Write a dense integer index of user ids, and the edges as index pairs."""
    graph_tables.write_indexed_graph(read_edges(spark, args.edges), args.output)


@_command("merge-changes", "edges changes table quarantine")
def _run_merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge follows and unfollows into a table, initializing it from the edge list if needed."""
    table = graph_tables.FollowTable(spark, args.table)
    table.create(read_edges(spark, args.edges))
    table.merge(tables.FOLLOW_CHANGES.read_path(spark, args.changes), args.quarantine)


@_command("follow-history", "edges changes table")
def _run_follow_history(spark: SparkSession, args: Namespace) -> None:
    """Write the validity intervals of each follow relationship."""
    change_feed = tables.FOLLOW_CHANGES.read_path(spark, args.changes)
    graph_tables.write_follow_history(
        read_edges(spark, args.edges), change_feed, args.table
    )


@_command("train", "model data_dir output")
def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train a model and save it with its results and holdout metrics."""
    read_args = spark, args.data_dir
    match args.model:
        case "forecast":
            training.train_forecast(inputs.all_series(*read_args), args.output)
        case "clusters":
            training.train_clusters(inputs.popular_series(*read_args), args.output)
        case "spam":
            labels = tables.ACCOUNT_LABELS.read(*read_args)
            training.train_spam_model(inputs.edges(*read_args), labels, args.output)
        case "recommender":
            change_feed = tables.FOLLOW_CHANGES.read(*read_args)
            training.train_recommender(
                inputs.edges(*read_args), change_feed, args.output
            )


@_command("stream", "job inbox state", "--edges --every")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over all available input, or keep it running on a trigger interval."""
    job_class, read_source = _STREAMS[args.job]
    job = job_class(spark, args.state)
    source = read_source(spark, args.inbox)
    if args.edges and isinstance(job, followers.LiveFollowerCounts):
        job.create(read_edges(spark, args.edges))
    if args.every:
        job.start(source, args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(source)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    require_path_absent(spark, args.output)
    tables.write_parquet(args.query(spark, args.data_dir), args.output)


def _add_arguments(parser: ArgumentParser, names: Sequence[str]) -> None:
    for name in names:
        parser.add_argument(name, **_ARGUMENTS[name])


def build_parser() -> ArgumentParser:
    """Build the argument parser. Run a parsed command with ``args.run(spark, args)``."""
    parser = ArgumentParser(
        "footfall", description="Jobs on pageview logs and follower graphs."
    )
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web UI during the run"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        _add_arguments(command, arguments)

    query_parser = commands.add_parser(
        "query", help="Write a ready-made query's result as Parquet."
    )
    query_commands = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in all_queries().items():
        command = query_commands.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.set_defaults(run=_run_query, query=query)
        _add_arguments(command, ["data_dir", "output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session, then clean up its scratch space."""
    args = build_parser().parse_args(argv)
    builder = SparkSession.builder.appName("footfall").config(
        "spark.ui.enabled", args.ui
    )
    with builder.getOrCreate() as spark:
        try:
            args.run(spark, args)
        finally:
            release_scratch(spark)
