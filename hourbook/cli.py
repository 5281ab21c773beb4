"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hourbook.jobs.daily import DailyStore
from hourbook.jobs.export import RequestExport
from hourbook.jobs.ingest import PageLoader
from hourbook.jobs.ledger import EntryLedger
from hourbook.jobs.merge import EntryMerge, EventMerge
from hourbook.jobs.refresh import refresh
from hourbook.jobs.retrain import Retrainer
from hourbook.jobs.sync import backfill, replay, sync
from hourbook.jobs.targets import TargetTrainer
from hourbook.learning.store import ModelStore
from hourbook.learning.validation import MIN_GAIN, TRIAL_BUDGET
from hourbook.operators.lookback import (
    SYNC_LOOKBACK_HOURS,
    TRAINING_LOOKBACK_HOURS,
    Lookback,
    parse_lookback_hours,
)
from hourbook.plans.catalog import catalog
from hourbook.session import build_session
from hourbook.sources.inputs import Inputs
from hourbook.streaming.calendar import (
    CurrentEvents,
    PageIngest,
    PolledEventPredictions,
)
from hourbook.streaming.job import StreamJob
from hourbook.streaming.sync import LogOnce, RetrainAndLog, UnloggedSightings
from hourbook.streaming.tracker import LabelMatches, OverdueEvents, ProjectHours


def _load_input_models(inputs: Inputs) -> ModelStore | None:
    return ModelStore.of(inputs) if inputs.model_versions.exists() else None


def _load_model_store(inputs: Inputs, args: argparse.Namespace) -> ModelStore:
    """Load a store with the input models, if any, and the retrained models in the output directory."""
    return ModelStore.at(inputs.spark, args.output, _load_input_models(inputs))


def _create_ledger(inputs: Inputs, args: argparse.Namespace) -> EntryLedger:
    return EntryLedger(inputs.spark, args.output, inputs.time_entries)


def _show_outcomes(attempts: DataFrame) -> None:
    attempts.groupBy("status", "reason").count().show(truncate=False)


def _sync(inputs: Inputs, args: argparse.Namespace) -> None:
    """Log the recent accepted events that have no time entry."""
    lookback = Lookback(
        args.as_of, parse_lookback_hours(args.lookback_hours, SYNC_LOOKBACK_HOURS)
    )
    if args.by_day:
        daily_store = DailyStore(inputs.spark, args.output)
        if not daily_store.entries.index.is_written():
            raise SystemExit(
                "Nothing is stored by day in the output folder; run store-by-day first."
            )
        events = daily_store.events_in(lookback)
        ledger = daily_store.ledger_for(lookback)
    else:
        events = inputs.calendar_events.read()
        ledger = _create_ledger(inputs, args)
    _show_outcomes(
        sync(
            events,
            ledger,
            _load_model_store(inputs, args),
            args.as_of,
            lookback.hours,
            args.cover_long_events,
        )
    )


def _backfill(inputs: Inputs, args: argparse.Namespace) -> None:
    """Log all past events that have no time entry."""
    _show_outcomes(
        backfill(
            inputs.calendar_events.read(),
            _create_ledger(inputs, args),
            _load_model_store(inputs, args),
            args.as_of,
        )
    )


def _replay(inputs: Inputs, args: argparse.Namespace) -> None:
    """Process a backlog of scheduler messages."""
    triggers = inputs.sync_triggers.read()
    events = inputs.calendar_events.read()
    _show_outcomes(
        replay(
            triggers,
            events,
            _create_ledger(inputs, args),
            _load_model_store(inputs, args),
        )
    )


def _export(inputs: Inputs, args: argparse.Namespace) -> None:
    """Write a JSON upload request for every missing time entry."""
    events = inputs.calendar_events.read()
    entries = inputs.time_entries.read()
    RequestExport(inputs.spark, args.output).run(
        events, entries, _load_model_store(inputs, args), args.as_of, args.wrap_days
    )


def _retrain(inputs: Inputs, args: argparse.Namespace) -> None:
    """Train and register a new model on recent entries, including those written by the sync job."""
    retrainer = Retrainer(inputs, args.output, _load_input_models(inputs))
    run = retrainer.run(
        args.as_of, args.lookback_hours, args.trials, min_gain=args.min_gain
    )
    if run:
        retrainer.metrics.read().filter(f"model_id = {run.version.model_id}").orderBy(
            "subset"
        ).show(truncate=False)


def _train_target(inputs: Inputs, args: argparse.Namespace) -> None:
    """Train a model for another target column, such as billable, and show the best trials."""
    trainer = TargetTrainer(inputs, args.output)
    run = trainer.run(
        args.target, args.as_of, args.text_column, args.trials, args.use_attendee_count
    )
    if run:
        trials = trainer.trials.read().filter(f"model_id = {run.version.model_id}")
        trials.orderBy(["mean_accuracy", "trial_no"], ascending=[False, True]).show(
            truncate=False
        )


def _refresh(inputs: Inputs, args: argparse.Namespace) -> None:
    """Refresh events and entries from all raw responses and polls."""
    refresh(Inputs(inputs.spark, args.input), args.output)


def _store_by_day(inputs: Inputs, args: argparse.Namespace) -> None:
    """Partition events and entries by day, and rewrite the partitions changed by polls and tracker responses."""
    DailyStore(inputs.spark, args.output).run(Inputs(inputs.spark, args.input))


def _ingest(inputs: Inputs, args: argparse.Namespace) -> None:
    """Load raw JSON responses into typed tables."""
    if args.what == "events":
        PageLoader.for_events(inputs.spark, args.output).load(inputs.event_pages.read())
    else:
        PageLoader.for_entries(inputs.spark, args.output).load(
            inputs.entry_pages.read()
        )


def _merge(inputs: Inputs, args: argparse.Namespace) -> None:
    """Upsert polled events or fetched entries into the stored tables."""
    if args.what == "events":
        EventMerge(inputs.spark, args.output, inputs.calendar_events).run(
            inputs.event_polls.read()
        )
    else:
        EntryMerge(inputs.spark, args.output, inputs.time_entries).run(
            inputs.entry_pages.read()
        )


_STREAM_FACTORIES: dict[str, Callable[[Inputs, argparse.Namespace], StreamJob]] = {
    "unlogged-events": lambda inputs, args: UnloggedSightings(
        inputs, args.output, args.lookback_hours
    ),
    "log-once": lambda inputs, args: LogOnce(
        inputs, args.output, args.lookback_hours, _load_model_store(inputs, args)
    ),
    "retrain-and-log": lambda inputs, args: RetrainAndLog(
        inputs, args.output, args.lookback_hours, args.first_night
    ),
    "ingest-pages": lambda inputs, args: PageIngest(inputs, args.output),
    "current-events": lambda inputs, args: CurrentEvents(inputs, args.output),
    "model-switch": lambda inputs, args: PolledEventPredictions(
        inputs, args.output, _load_model_store(inputs, args)
    ),
    "label-matches": lambda inputs, args: LabelMatches(inputs, args.output),
    "overdue-events": lambda inputs, args: OverdueEvents(inputs, args.output),
    "project-hours": lambda inputs, args: ProjectHours(inputs, args.output),
}


def _stream(inputs: Inputs, args: argparse.Namespace) -> None:
    """Run a stream until it has caught up, or with --interval, until it is stopped."""
    _STREAM_FACTORIES[args.name](inputs, args).start(
        args.interval, args.files_per_batch
    ).awaitTermination()


def _query(inputs: Inputs, args: argparse.Namespace) -> None:
    """Run a predefined query, and show its first rows or write the full result to a new Parquet directory."""
    result = catalog()[args.name](inputs.spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.utcoffset() is None:
        raise argparse.ArgumentTypeError(
            "give a time with an offset, such as 2025-04-16T16:00:00Z"
        )
    return timestamp


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hourbook", description="Turn calendar events into time entries."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *, with_as_of: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("--input", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output",
            required=handler is not _query,
            help="folder for what is written",
        )
        if with_as_of:
            subparser.add_argument(
                "--as-of",
                type=_parse_timestamp,
                default=datetime.now(UTC),
                help="default: now",
            )
        return subparser

    sync_parser = add_command("sync", _sync, with_as_of=True)
    sync_parser.add_argument(
        "--lookback-hours", help=f"{SYNC_LOOKBACK_HOURS} if absent or unreadable"
    )
    read_mode = sync_parser.add_mutually_exclusive_group()
    read_mode.add_argument(
        "--cover-long-events",
        action="store_true",
        help="read entries back to the earliest event",
    )
    read_mode.add_argument(
        "--by-day",
        action="store_true",
        help="read the window's days as store-by-day left them",
    )
    add_command("backfill", _backfill, with_as_of=True)
    add_command("replay", _replay)
    export_parser = add_command("export", _export, with_as_of=True)
    export_parser.add_argument(
        "--wrap-days", action="store_true", help="write durations modulo one day"
    )
    retrain_parser = add_command("retrain", _retrain, with_as_of=True)
    retrain_parser.add_argument(
        "--lookback-hours", type=int, default=TRAINING_LOOKBACK_HOURS
    )
    retrain_parser.add_argument(
        "--trials",
        type=int,
        default=TRIAL_BUDGET,
        help="tuning budget; 0 turns tuning off",
    )
    retrain_parser.add_argument(
        "--min-gain",
        type=float,
        default=MIN_GAIN,
        help="stop tuning below this gain; 0 never stops",
    )
    target_parser = add_command("train-target", _train_target, with_as_of=True)
    target_parser.add_argument(
        "target", help="a column of the examples or their projects"
    )
    target_parser.add_argument("--text-column", default="event_text")
    target_parser.add_argument(
        "--trials",
        type=int,
        default=TRIAL_BUDGET,
        help="tuning budget, which is spent in full",
    )
    target_parser.add_argument(
        "--use-attendee-count",
        action="store_true",
        help="add the number of attendees as an input",
    )
    add_command("refresh", _refresh)
    add_command("store-by-day", _store_by_day)
    add_command("ingest", _ingest).add_argument("what", choices=["events", "entries"])
    add_command("merge", _merge).add_argument("what", choices=["events", "entries"])
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=_STREAM_FACTORIES)
    stream_parser.add_argument(
        "--interval", help="how often to look for new files, such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--lookback-hours",
        type=int,
        default=SYNC_LOOKBACK_HOURS,
        help="how far each poll looks back",
    )
    stream_parser.add_argument(
        "--first-night",
        type=date.fromisoformat,
        help="retrain-and-log: the first night to train on",
    )
    add_command("query", _query).add_argument("name", choices=catalog())
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hourbook").setLevel(logging.INFO)
    inputs = Inputs(spark or build_session(), args.input)
    args.handler(inputs.merged_in(args.output) if args.output else inputs, args)
