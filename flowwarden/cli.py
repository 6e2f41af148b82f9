"""Run the batch and streaming jobs from the command line."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flowwarden.jobs.archive import compact_prediction_log
from flowwarden.jobs.evidence import export_evidence
from flowwarden.jobs.preparation import prepare_training_table
from flowwarden.jobs.replay import replay_flows
from flowwarden.jobs.training import flows_to_model_bundle, train_and_evaluate
from flowwarden.models.bundle import load_model_bundle
from flowwarden.models.export import export_model_tables
from flowwarden.models.selection import tune_forest, tuning_leaderboard
from flowwarden.models.training import train_forest, train_logistic
from flowwarden.operators.captures import decode_packets
from flowwarden.operators.cleaning import usable_flows
from flowwarden.operators.profiling import query_flows
from flowwarden.operators.splitting import train_test_split
from flowwarden.schema import PREDICTION_SCHEMA
from flowwarden.session import SQL_DEFAULTS, build_session, preferring
from flowwarden.sources.day_files import read_day_files
from flowwarden.sources.drop_folders import read_captures
from flowwarden.sources.storage import stored
from flowwarden.sources.tables import read_flows_parquet, stream_parquet
from flowwarden.sources.topics import (
    DEFAULT_BATCH_CAP,
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from flowwarden.streaming import incidents, summaries
from flowwarden.streaming.detection import Detector, run_files_to_alerts
from flowwarden.streaming.intake import (
    CaptureMeter,
    CapturePublisher,
    FileIntake,
    InboxLoader,
    InboxPublisher,
)
from flowwarden.streaming.job import AVAILABLE_NOW, DEFAULT_TRIGGER, await_all

Options = argparse.Namespace
_TRAINERS = {"forest": train_forest, "logistic": train_logistic}
_SUMMARY_JOBS = {
    "timeline": summaries.ClassTimeline,
    "targets": summaries.TargetAttackRates,
    "attackers": summaries.AttackerLedger,
    "incidents": incidents.IncidentTracker,
    "scan-follow-ups": incidents.ScanFollowUps,
}
_MAX_DISPLAY_ROWS = 200


def _plan(spark: SparkSession, options: Options) -> None:
    """Run a ready-made plan, such as flows.cleaning_funnel, over a data folder."""
    module, _, function = options.name.partition(".")
    plan = getattr(importlib.import_module(f"flowwarden.plans.{module}"), function)
    _write_or_show(plan(spark, options.data_dir), options)


def _sql(spark: SparkSession, options: Options) -> None:
    """Run SQL over labelled flows, which the statement names {flows}."""
    _write_or_show(query_flows(_read_flows(spark, options), options.statement), options)


def _prepare(spark: SparkSession, options: Options) -> None:
    """Clean labelled flows and store the training table."""
    keep = ["id"] if options.keep_id else []
    prepare_training_table(spark, _read_flows(spark, options), options.table, keep=keep)


def _train(spark: SparkSession, options: Options) -> None:
    """Train and test a model on labelled flows or a training table, and save it as a bundle."""
    flows = _read_flows(spark, options)
    trainer = _TRAINERS[options.model]
    if options.table:
        flows_to_model_bundle(
            spark, flows, options.table, options.bundle, trainer=trainer
        )
    else:
        train_and_evaluate(flows, trainer, bundle_path=options.bundle)


def _tune(spark: SparkSession, options: Options) -> None:
    """Rank depths and sizes of the forest, validating on a part of the training rows."""
    train, _ = train_test_split(
        stored(usable_flows(_read_flows(spark, options)), "usable-flows")
    )
    fitting, validation = train_test_split(train, train=0.8, seed=7)
    results = tune_forest(fitting, validation, options.depths, options.trees)
    _write_or_show(tuning_leaderboard(results), options)


def _export(spark: SparkSession, options: Options) -> None:
    """Write a saved forest, and a linear model if given, as the model tables of a data folder."""
    export_model_tables(spark, options.data_dir, options.forest, options.linear)


def _replay(spark: SparkSession, options: Options) -> None:
    """Publish labelled flows as live messages."""
    replay_flows(_read_flows(spark, options), _build_topic(spark, options))


def _archive(spark: SparkSession, options: Options) -> None:
    """Rewrite a prediction log as an archive divided by date."""
    compact_prediction_log(
        spark.read.parquet(options.log), options.archive, options.dates
    )


def _decode(spark: SparkSession, options: Options) -> None:
    """Expand a folder of packet captures into a table of packet headers."""
    _write_or_show(decode_packets(read_captures(spark, options.captures)), options)


def _evidence(spark: SparkSession, options: Options) -> None:
    """Cut the packets of each detected attack out of a folder of captures, into small captures."""
    model = load_model_bundle(spark, options.bundle)
    _write_or_show(
        export_evidence(spark, options.captures, model, options.evidence_dir), options
    )


def _meter(spark: SparkSession, options: Options) -> None:
    """Watch a folder of packet captures and put their flows into the inbox as CSV files."""
    meter = CaptureMeter(
        spark, options.job_dir, options.inbox, **_get_batch_limits(options)
    )
    _watch_folder(meter, options.captures, options)


def _publish(spark: SparkSession, options: Options) -> None:
    """Watch the flow inbox and publish every line as a message."""
    publisher = InboxPublisher(
        spark,
        options.job_dir,
        _build_topic(spark, options),
        quoting=options.quoting,
        **_get_batch_limits(options),
    )
    _watch_folder(publisher, options.inbox, options)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Watch the flow inbox and append every line to a typed flow table."""
    loader = InboxLoader(
        spark, options.job_dir, quoting=options.quoting, **_get_batch_limits(options)
    )
    _watch_folder(loader, options.inbox, options)


def _detect(spark: SparkSession, options: Options) -> None:
    """Score the flow topic into the prediction and attack logs and their summaries."""
    messages = _build_topic(spark, options).subscribe(options.max_messages)
    _build_detector(spark, options).run(messages, options.trigger)


def _guard(spark: SparkSession, options: Options) -> None:
    """Run the whole live side, from a folder of packet captures to logs and summaries."""
    publisher = CapturePublisher(
        spark, f"{options.job_dir}/captures", _build_topic(spark, options)
    )
    detector = _build_detector(spark, options)
    run_files_to_alerts(
        options.captures, publisher, detector, options.trigger, options.max_messages
    )


def _follow(spark: SparkSession, options: Options) -> None:
    """Follow a prediction log with one of the jobs that condense it."""
    job = _SUMMARY_JOBS[options.job](spark, options.job_dir)
    await_all(
        [
            job.start(
                stream_parquet(spark, options.log, PREDICTION_SCHEMA), options.trigger
            )
        ]
    )


def _show(spark: SparkSession, options: Options) -> None:
    """Print or store what a job that follows the prediction log holds so far."""
    _write_or_show(_SUMMARY_JOBS[options.job](spark, options.job_dir).result(), options)


def _read_flows(spark: SparkSession, options: Options) -> DataFrame:
    if options.format == "parquet":
        return read_flows_parquet(spark, options.flows)
    if options.format == "inferred-csv":
        return read_day_files(spark, options.flows, schema=None)
    return read_day_files(spark, options.flows)


def _build_topic(spark: SparkSession, options: Options) -> Topic:
    if options.brokers:
        return KafkaTopic(spark, options.brokers, options.topic)
    return FolderTopic(spark, options.topic_dir)


def _build_detector(spark: SparkSession, options: Options) -> Detector:
    model = load_model_bundle(spark, options.bundle)
    extended = (
        {"message_features": model.features} if options.further_statistics else {}
    )
    return Detector(
        spark,
        options.job_dir,
        model,
        options.console_rows,
        on_invalid=options.on_invalid,
        **extended,
    )


def _get_batch_limits(options: Options) -> dict[str, int | None]:
    return {"max_files": options.max_files, "max_bytes": options.max_bytes}


def _watch_folder(job: FileIntake, folder: str, options: Options) -> None:
    await_all(
        [job.watch(folder, options.trigger, options.processed_dir, options.failed_dir)]
    )


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    names = (
        "flows",
        "output",
        "topic",
        "trigger",
        "files",
        "csv",
        "detector",
        "follower",
    )
    shared = {name: argparse.ArgumentParser(add_help=False) for name in names}
    shared["flows"].add_argument(
        "flows", help="a folder of day files, or a Parquet table"
    )
    shared["flows"].add_argument(
        "--format",
        choices=["csv", "inferred-csv", "parquet"],
        default="csv",
        help="inferred-csv reads day files with any further statistics",
    )
    shared["output"].add_argument(
        "--output", help="store the result as Parquet; do not print it"
    )
    where = shared["topic"].add_mutually_exclusive_group(required=True)
    where.add_argument("--brokers", help="Kafka bootstrap servers")
    where.add_argument("--topic-dir", help="a folder that stands in for the topic")
    shared["topic"].add_argument(
        "--topic", default=DEFAULT_TOPIC, help="the Kafka topic's name"
    )
    shared["trigger"].add_argument(
        "--trigger",
        default=DEFAULT_TRIGGER,
        help=f"an interval, or {AVAILABLE_NOW} to catch up",
    )
    shared["files"].add_argument(
        "--max-files", type=int, help="files to consume at once"
    )
    shared["files"].add_argument(
        "--max-bytes", type=int, help="bytes to consume at once"
    )
    shared["files"].add_argument(
        "--processed-dir", help="where to move the files that are done"
    )
    shared["files"].add_argument(
        "--failed-dir", help="where to move the files that are broken"
    )
    shared["csv"].add_argument(
        "--quoting", action="store_true", help="cells may be in quotes"
    )
    shared["follower"].add_argument("job", choices=list(_SUMMARY_JOBS))
    detector = shared["detector"]
    detector.add_argument(
        "--max-messages", type=int, default=DEFAULT_BATCH_CAP, help="0: no cap"
    )
    detector.add_argument(
        "--on-invalid", choices=["score", "flag", "drop"], default="score"
    )
    detector.add_argument(
        "--console-rows", type=int, default=20, help="summary rows to print"
    )
    detector.add_argument(
        "--further-statistics",
        action="store_true",
        help="messages carry all the model's features, also those that this library does not know",
    )
    return shared


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(prog="flowwarden", description=__doc__)
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = _build_parent_parsers()

    def command(
        run: Callable, positionals: str, groups: str = ""
    ) -> argparse.ArgumentParser:
        parents = [shared[name] for name in groups.split()]
        name = run.__name__.lstrip("_")
        sub = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        for positional in positionals.split():
            sub.add_argument(positional)
        sub.set_defaults(run=run)
        return sub

    command(_plan, "name data_dir", "output")
    command(_sql, "statement", "flows output")
    prepare = command(_prepare, "table", "flows")
    prepare.add_argument(
        "--keep-id", action="store_true", help="so that train can split the table"
    )
    train = command(_train, "bundle", "flows")
    train.add_argument("--model", choices=list(_TRAINERS), default="forest")
    train.add_argument("--table", help="also store the cleaned training table here")
    tune = command(_tune, "", "flows output")
    tune.add_argument("--depths", type=int, nargs="+", default=[8, 10, 12])
    tune.add_argument("--trees", type=int, nargs="+", default=[50, 100, 150])
    export = command(_export, "forest data_dir")
    export.add_argument("--linear", help="the bundle of a logistic model")
    command(_replay, "", "flows topic")
    archive = command(_archive, "log archive")
    archive.add_argument(
        "--dates", type=date.fromisoformat, nargs="+", help="default: all"
    )
    command(_decode, "captures", "output")
    command(_evidence, "captures bundle evidence_dir", "output")
    command(_meter, "captures inbox job_dir", "trigger files")
    command(_publish, "inbox job_dir", "topic trigger files csv")
    command(_ingest, "inbox job_dir", "trigger files csv")
    command(_detect, "bundle job_dir", "topic trigger detector")
    command(_guard, "captures bundle job_dir", "topic trigger detector")
    command(_follow, "log job_dir", "follower trigger")
    command(_show, "job_dir", "follower output")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session if there is one."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowwarden").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in options.conf)
    spark = SparkSession.getActiveSession() or build_session(settings)
    with preferring(spark, SQL_DEFAULTS):
        options.run(spark, options)
