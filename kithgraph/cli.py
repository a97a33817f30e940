"""Command-line interface for running jobs and predefined queries, and for managing published tables."""

import argparse
import logging
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kithgraph.functions.times import DEFAULT_TIME_FORMAT
from kithgraph.plans.community_detection import detect_local_communities
from kithgraph.plans.link_prediction import predict_links
from kithgraph.plans.results import JobResult
from kithgraph.queries.catalog import catalog
from kithgraph.runtime.scratch import new_workspace
from kithgraph.session import build_session
from kithgraph.settings import PredictionSettings, SearchSettings
from kithgraph.sources.feeds import DEFAULT_MAX_REJECTED, read_seed_lists
from kithgraph.sources.sinks import Sink, resolve_sink
from kithgraph.sources.swaps import Swap
from kithgraph.sources.text import read_lines
from kithgraph.streaming.graph_updates import LiveDegrees, TriangleClosures
from kithgraph.streaming.ingest import ContactIngest
from kithgraph.streaming.pair_activity import (
    ContactBursts,
    DailyPairCounts,
    LinkRegister,
    WeeklyTemporalGraph,
)
from kithgraph.streaming.prediction_hits import PredictionHits

# Read credentials from environment variables to keep them out of process listings and shell history.
_CREDENTIAL_ENV_VARS = {
    "user": "KITHGRAPH_JDBC_USER",
    "password": "KITHGRAPH_JDBC_PASSWORD",
}

_STREAM_JOBS = {
    "ingest": ContactIngest,
    "daily-counts": DailyPairCounts,
    "weekly-graph": WeeklyTemporalGraph,
    "new-links": LinkRegister,
    "bursts": ContactBursts,
    "triangles": TriangleClosures,
    "degrees": LiveDegrees,
    "hits": PredictionHits,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the command. Exits with status 2 on invalid input."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kithgraph").setLevel(logging.INFO)
    try:
        options.run(options)
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kithgraph", description="Community search and link prediction on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    search = subparsers.add_parser(
        "detect-communities", help="find the accounts in the seeds' communities"
    )
    search.set_defaults(run=_detect_communities)
    search.add_argument("edges", help="files of src,dst lines")
    search.add_argument("labels", help="files of id,label lines")
    seed_group = search.add_mutually_exclusive_group(required=True)
    seed_group.add_argument(
        "--seeds",
        help="vertex ids separated by commas; write --seeds=-5,9 if the first is negative",
    )
    seed_group.add_argument("--seed-file", help="files with one such list per line")
    search.add_argument(
        "--threshold",
        type=float,
        default=SearchSettings.threshold,
        help="share needed to join",
    )
    search.add_argument(
        "--max-steps",
        type=int,
        default=SearchSettings.max_steps,
        help="uphill moves per seed",
    )

    predict = subparsers.add_parser(
        "predict-links", help="score likely links from a contact log"
    )
    predict.set_defaults(run=_predict_links)
    predict.add_argument("contacts", help="files of src,dst,time lines")
    predict.add_argument("held_out", help="files of src,dst lines")
    predict.add_argument(
        "--decay",
        type=float,
        default=PredictionSettings.decay,
        help="weight kept per snapshot",
    )
    predict.add_argument(
        "--windows",
        type=int,
        default=PredictionSettings.windows,
        help="divisor of the time span",
    )
    predict.add_argument(
        "--time-format", default=DEFAULT_TIME_FORMAT, help="Spark datetime pattern"
    )

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of Parquet tables"
    )
    query.set_defaults(run=_run_query)
    query.add_argument(
        "name", choices=catalog(), metavar="name", help="see the list command"
    )
    query.add_argument("folder", help="the data folder")

    stream = subparsers.add_parser(
        "stream",
        help="keep a table current from the Parquet files that arrive in a folder",
    )
    stream.set_defaults(run=_run_stream)
    stream.add_argument("name", choices=_STREAM_JOBS)
    stream.add_argument("inbox", help="the folder in which files arrive")
    stream.add_argument(
        "state", help="the job's own folder; give the same one to continue"
    )
    stream.add_argument(
        "--start-from",
        help="Parquet table: the edges for degrees, the recommendations for hits",
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes', instead of catching up once",
    )

    history = subparsers.add_parser(
        "history", help="list the publications and rollbacks at a destination"
    )
    history.set_defaults(run=_show_history)

    rollback = subparsers.add_parser(
        "roll-back", help="bring back the tables that the last publication replaced"
    )
    rollback.set_defaults(run=_rollback_table)
    rollback.add_argument(
        "--table", help="undo the last publication that holds this table instead"
    )

    recover = subparsers.add_parser(
        "recover",
        help="put back the old tables after a job was killed while publishing",
    )
    recover.set_defaults(run=_recover)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_list_queries
    )

    for job_parser in (search, predict):
        job_parser.add_argument("--quarantine", help="folder for rejected lines")
        job_parser.add_argument(
            "--strict", action="store_true", help="fail on a rejected line"
        )
        job_parser.add_argument(
            "--max-rejected",
            type=float,
            default=DEFAULT_MAX_REJECTED,
            help="fail above this share of them",
        )
    for command in (search, predict, query, stream, history, rollback, recover):
        command.add_argument(
            "--destination",
            required=command not in (query, stream),
            help="a folder or a JDBC URL",
        )
        command.add_argument(
            "--jdbc-option",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
        )
    parser.set_defaults(keep_previous=False)
    for command in (search, predict, query, stream):
        command.add_argument(
            "--keep-previous",
            action="store_true",
            help="keep replaced database tables for roll-back",
        )
    return parser


def _detect_communities(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    quarantine = resolve_sink(options.quarantine or new_workspace(spark, "quarantine"))
    seeds = options.seeds
    if options.seed_file:
        seeds = read_seed_lists(
            read_lines(spark, options.seed_file, "starts"), quarantine, options.strict
        ).rows
    result = detect_local_communities(
        spark,
        options.edges,
        options.labels,
        seeds,
        _create_sink(options),
        threshold=options.threshold,
        max_steps=options.max_steps,
        quarantine=quarantine,
        strict=options.strict,
        max_rejected=options.max_rejected,
    )
    _print_summary(result)


def _predict_links(options: argparse.Namespace) -> None:
    result = predict_links(
        _create_session(options),
        options.contacts,
        options.held_out,
        _create_sink(options),
        decay=options.decay,
        windows=options.windows,
        time_format=options.time_format,
        quarantine=options.quarantine,
        strict=options.strict,
        max_rejected=options.max_rejected,
    )
    _print_summary(result)


def _run_query(options: argparse.Namespace) -> None:
    _output_result(
        catalog()[options.name].run(_create_session(options), options.folder), options
    )


def _run_stream(options: argparse.Namespace) -> None:
    job = _STREAM_JOBS[options.name](_create_session(options), options.state)
    if isinstance(job, (LiveDegrees, PredictionHits)):
        if not options.start_from:
            raise ValueError(f"the {options.name} job needs --start-from")
        job.initialize(job.spark.read.parquet(options.start_from))
    if options.every:
        job.start(
            job.watch(options.inbox), processingTime=options.every
        ).awaitTermination()
    else:
        job.catch_up(options.inbox)
    _output_result(job.result(), options)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.destination:
        _create_sink(options).replace({options.name.replace("-", "_"): result_df})
    else:
        result_df.show(truncate=False)


def _show_history(options: argparse.Namespace) -> None:
    _print_swaps(_create_sink(options).history(_create_session(options)))


def _rollback_table(options: argparse.Namespace) -> None:
    _print_swaps(
        [_create_sink(options).roll_back(_create_session(options), options.table)]
    )


def _recover(options: argparse.Namespace) -> None:
    _print_swaps(_create_sink(options).recover(_create_session(options)))


def _print_swaps(swaps: Sequence[Swap]) -> None:
    for swap in swaps:
        action = f"rollback of {swap.reverts}" if swap.reverts else "publication"
        print(f"{swap.id} {swap.state:6} {action}: {', '.join(sorted(swap.tables))}")


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name:30} {query.summary}")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(f"kithgraph {options.command}", options.master)


def _create_sink(options: argparse.Namespace) -> Sink:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return resolve_sink(
        options.destination,
        dict(options.jdbc_option) | credentials,
        options.keep_previous,
    )


def _print_summary(result: JobResult) -> None:
    print(f"wrote {', '.join(result.tables)}")
    for feed, count in result.rejected.items():
        if count:
            print(f"set aside {count} {feed} lines in {result.quarantine}")
