"""The command line. Run it as ``python -m trendloom``, or give this file to ``spark-submit``."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trendloom.functions.numbers import DEFAULT_SEED
from trendloom.jobs.analysis import cluster_records, explain_records
from trendloom.jobs.dashboard import Dashboard
from trendloom.jobs.ingestion import load_message_dump
from trendloom.jobs.producer import produce_from_polls
from trendloom.jobs.reporting import backfill_reports, export_logs
from trendloom.operators.reports import Reports
from trendloom.plans.registry import QUERIES
from trendloom.session import build_session
from trendloom.sources.inputs import read_records, read_table, stream_table
from trendloom.sources.result_logs import ResultLogs
from trendloom.sources.topics import ConnectorTopic, FolderTopic, Topic
from trendloom.streaming.consumer import (
    ResultLogsCallback,
    ReportingConsumer,
    WholeConsumer,
)
from trendloom.streaming.outcomes import HitOutcomes, union_search_and_detail_responses
from trendloom.streaming.producer import Producer, ReplayRecords
from trendloom.streaming.stages import run_stages


def produce(spark: SparkSession, args: Namespace) -> None:
    """Publish the hits of landed polls as video messages."""
    names = ("category_responses", "search_responses", "detail_responses")
    categories, searches, details = (
        read_table(spark, args.data, name) for name in names
    )
    produce_from_polls(categories, searches, details, _create_topic(args), args.output)


def produce_stream(spark: SparkSession, args: Namespace) -> None:
    """Publish detail responses as they land."""
    categories = read_table(spark, args.data, "category_responses")
    seen = read_table(spark, args.data, "seen_hashtags") if args.from_seen else None
    job = Producer(
        spark, args.output, categories, _create_topic(args), seen, args.compact
    )
    details = stream_table(spark, args.data, "detail_responses", args.max_files)
    job.start(details, args.every).awaitTermination()


def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish stored video records as they are."""
    job = ReplayRecords(spark, args.output, _create_topic(args), sort=True)
    records = stream_table(spark, args.data, "video_records", args.max_files)
    job.start(records, args.every).awaitTermination()


def consume(spark: SparkSession, args: Namespace) -> None:
    """Analyse a topic in batches and save the results."""
    followers: list[ResultLogsCallback] = (
        [Dashboard(spark, args.pages).refresh] if args.pages else []
    )
    if args.export:
        options = dict(args.option)
        receipts = f"{args.output}/exported"
        followers.append(lambda logs: export_logs(logs, args.export, options, receipts))
    sinks = {
        "logs": _create_result_logs(spark, args, args.logs or f"{args.output}/logs"),
        "followers": followers,
    }
    if args.reports_only:
        job = ReportingConsumer(spark, args.output, **sinks)
    else:
        job = WholeConsumer(spark, args.output, seed=args.seed, **sinks)
    job.start(
        _create_topic(args, args.max_files).subscribe(spark), args.every
    ).awaitTermination()


def follow_hits(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of how each search hit has been answered."""
    names = ("search_responses", "detail_responses")
    streams = (stream_table(spark, args.data, name, args.max_files) for name in names)
    HitOutcomes(spark, args.output).start(
        union_search_and_detail_responses(*streams), args.every
    ).awaitTermination()


def load_dump(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of JSON lines into a typed table."""
    load_message_dump(spark, args.dump, args.output)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the five result logs from stored records."""
    backfill_reports(
        _load_records(spark, args), _create_result_logs(spark, args, args.output)
    )


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Save signatures, similar pairs and clusters for each batch of stored records."""
    cluster_records(_load_records(spark, args), args.output, args.seed)


def explain(spark: SparkSession, args: Namespace) -> None:
    """Save a model and its explanations for each batch of stored records."""
    explain_records(_load_records(spark, args), args.output, args.seed)


def export(spark: SparkSession, args: Namespace) -> None:
    """Append what is new in the result logs to another store."""
    export_logs(
        _create_result_logs(spark, args, args.logs),
        args.connector,
        dict(args.option),
        args.output,
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Save and print the dashboard's pages."""
    _print_pages(
        Dashboard(spark, args.output).refresh(
            _create_result_logs(spark, args, args.logs)
        )
    )


def stages(spark: SparkSession, args: Namespace) -> None:
    """Run producer, consumer and dashboard over the responses that have landed."""
    categories = read_table(spark, args.data, "category_responses")
    details = stream_table(spark, args.data, "detail_responses", args.max_files)
    _print_pages(run_stages(categories, details, args.output, args.max_files))


def query(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a ready-made query, or save all of them."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.save(args.output, args.format)
    else:
        result.show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    """One subcommand for each function above."""
    data = _build_option_parser(
        "--data", required=True, help="folder with the input tables"
    )
    output = _build_option_parser(
        "--output", required=True, help="folder for results, state and checkpoints"
    )
    logs = _build_option_parser(
        "--logs", required=True, help="folder with the five result logs"
    )
    dump = _build_option_parser(
        "--dump", required=True, help="folder with files of JSON lines"
    )
    seed = _build_option_parser(
        "--seed", type=int, default=DEFAULT_SEED, help="fixes all random draws"
    )
    max_files = _build_option_parser(
        "--max-files", type=int, help="most input files in one micro-batch"
    )
    every = _build_option_parser(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    file_format = _build_option_parser(
        "--format", default="parquet", help="file format (default: parquet)"
    )
    records = _build_option_parser(
        "--records", required=True, help="files of video records"
    )

    key_and_value = {"action": "append", "type": _setting, "metavar": "KEY=VALUE"}
    store_options = _build_option_parser(
        "--option",
        default=[],
        help="connector option; {log} is the log's name",
        **key_and_value,
    )
    log_format = _build_option_parser(
        "--log-format", default="parquet", help="file format of the result logs"
    )
    log_format.add_argument(
        "--log-option", default=[], help="option of that format", **key_and_value
    )
    topic = ArgumentParser(add_help=False)
    either = topic.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--topic-folder", help="use a folder of JSON lines as the topic"
    )
    either.add_argument("--topic-option", help="connector option", **key_and_value)
    topic.add_argument(
        "--connector", default="kafka", help="connector name (default: kafka)"
    )

    parser = ArgumentParser(
        prog="trendloom", description="Video trend analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    add(produce, data, topic, output)
    producer = add(produce_stream, data, topic, output, every, max_files)
    producer.add_argument(
        "--from-seen", action="store_true", help="start from the table seen_hashtags"
    )
    producer.add_argument(
        "--compact", action="store_true", help="remember tags in Bloom filters"
    )
    add(replay, data, topic, output, every, max_files)
    consumer = add(
        consume, topic, output, seed, every, max_files, log_format, store_options
    )
    consumer.add_argument(
        "--reports-only",
        action="store_true",
        help="leave out noise, clusters and explanations",
    )
    consumer.add_argument(
        "--logs", help="result logs to continue (default: below the output)"
    )
    consumer.add_argument(
        "--pages", help="folder of dashboard pages to refresh after every save"
    )
    consumer.add_argument(
        "--export", metavar="CONNECTOR", help="also send every save to this store"
    )
    add(follow_hits, data, output, every, max_files)
    add(load_dump, dump, output)
    add(backfill, records, file_format, output, log_format)
    add(cluster, records, file_format, output, seed)
    add(explain, records, file_format, output, seed)
    store = add(export, logs, output, log_format, store_options)
    store.add_argument(
        "--connector", required=True, help="connector name, such as jdbc or console"
    )
    add(dashboard, logs, output, log_format)
    add(stages, data, output, max_files)
    named = add(query, data, file_format)
    named.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    named.add_argument("--output", help="new folder for the whole result")
    named.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active session if there is one."""
    args = build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _build_option_parser(flag: str, **settings) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(flag, **settings)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _create_result_logs(spark: SparkSession, args: Namespace, path: str) -> ResultLogs:
    return ResultLogs(spark, path, args.log_format, dict(args.log_option))


def _create_topic(args: Namespace, max_files: int | None = None) -> Topic:
    if args.topic_folder:
        return FolderTopic(args.topic_folder, max_files)
    if max_files is not None:
        raise ValueError(
            "limit a connector by an option of its own, such as maxOffsetsPerTrigger"
        )
    return ConnectorTopic(dict(args.topic_option), args.connector)


def _load_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_records(spark, args.records, args.format)


def _print_pages(pages: Reports) -> None:
    for name, rows in pages.items():
        print(name)
        rows.orderBy("line_no").show(truncate=False)


if __name__ == "__main__":
    main()
