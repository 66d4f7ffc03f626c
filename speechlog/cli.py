"""Run speechlog's jobs, streams and queries.

Each command's options and help text are generated from its function's parameters and docstring.
"""

import argparse
import dataclasses
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from speechlog import schemas
from speechlog.jobs import (
    audio_store,
    event_store,
    intake,
    packing,
    rollups,
    snapshots,
    synthesis,
)
from speechlog.jobs.erasure import erase_clients
from speechlog.jobs.narration import narrate
from speechlog.models import failure_risk, suggestions, synthesis_time
from speechlog.queries.registry import QUERIES
from speechlog.session import build_session
from speechlog.sources.datasets import read_table, watch_table
from speechlog.sources.events import stream_events
from speechlog.sources.folders import watch_event_lines
from speechlog.sources.tables import publish
from speechlog.streaming import calls, reports, summaries
from speechlog.streaming.intake import start_event_landing, start_synthesis
from speechlog.streaming.runner import StreamJob
from speechlog.streaming.sinks import ConsoleSink, TableSink, TranscriptSink

SourceReader = Callable[..., DataFrame]


@dataclasses.dataclass(frozen=True)
class Command:
    """A CLI command: the function to call and the readers that load its DataFrame parameters."""

    function: Callable[..., object]
    sources: Mapping[str, SourceReader] = dataclasses.field(default_factory=dict)

    @property
    def signature(self) -> inspect.Signature:
        """The function's signature."""
        return inspect.signature(self.function)

    @property
    def is_stream(self) -> bool:
        """Whether the command starts a streaming job."""
        return self.signature.return_annotation is StreamJob

    @property
    def returns_unwritten_table(self) -> bool:
        """Whether the function returns a DataFrame that the CLI is responsible for writing."""
        signature = self.signature
        return (
            signature.return_annotation is DataFrame
            and "output" not in signature.parameters
        )


def list_queries() -> None:
    """List the queries available to the ``query`` command."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def run_query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a named query against a data directory."""
    if name not in QUERIES:
        raise SystemExit(
            f"there is no query {name!r}; the command 'list' names them all"
        )
    return QUERIES[name](spark, data)


def _batch_source(schema: StructType) -> SourceReader:
    return lambda spark, path, **_: read_table(spark, path, schema)


def _stream_source(schema: StructType) -> SourceReader:
    return partial(watch_table, schema=schema)


_EVENT_SOURCES = {"events": partial(stream_events, schema=schemas.EVENT)}
_MINIMAL_EVENT_SOURCES = {
    "events": partial(stream_events, schema=schemas.MINIMAL_EVENT)
}
_CALL_SOURCES = {"calls": _stream_source(schemas.CALL)}
_REPLY_SOURCES = {"replies": _stream_source(schemas.REPLY)}
_STREAM_QUEUE_SOURCES = {
    "requests": _stream_source(schemas.REQUEST),
    "styles": _batch_source(schemas.EMOTION_STYLE),
}
_BATCH_QUEUE_SOURCES = {"requests": _batch_source(schemas.REQUEST)}
_SINKS = {
    "console": lambda _: ConsoleSink(),
    "table": TableSink,
    "transcript": TranscriptSink,
}
_STREAM_OPTION_HELP = (
    "an option of Spark's file source, such as maxBytesPerTrigger=10g, maxFileAge=30d, or "
    "cleanSource=archive with sourceArchiveDir=FOLDER; may be repeated"
)

COMMANDS = {
    "list": Command(list_queries),
    "query": Command(run_query),
    "intake": Command(intake.run_intake),
    "legacy-intake": Command(intake.run_legacy_intake),
    "intake-and-summarize": Command(intake.run_intake_and_summarize),
    "answer-failures": Command(intake.answer_failures),
    "store-audio": Command(intake.store_reply_audio),
    "screen-requests": Command(intake.screen_requests),
    "synthesize": Command(synthesis.run_bulk_synthesis),
    "synthesize-offline": Command(synthesis.run_offline_synthesis),
    "synthesize-cached": Command(synthesis.run_cached_synthesis),
    "narrate": Command(narrate),
    "render-speech": Command(synthesis.render_speech),
    "snapshot": Command(snapshots.publish_snapshot),
    "log-snapshots": Command(snapshots.publish_log_snapshots),
    "pack": Command(packing.pack_folder),
    "export-events": Command(event_store.export_events),
    "merge-events": Command(event_store.merge_event_files),
    "compact-events": Command(event_store.compact_events),
    "check-events": Command(event_store.check_event_quality),
    "import-logs": Command(event_store.import_logs),
    "migrate-logs": Command(event_store.migrate_logs),
    "serve-downloads": Command(audio_store.serve_downloads),
    "restore-audio": Command(audio_store.restore_audio),
    "erase-clients": Command(erase_clients),
    "apply-retention": Command(audio_store.apply_retention),
    "backfill-metrics": Command(rollups.backfill_metrics),
    "update-daily-usage": Command(rollups.update_daily_usage),
    "estimate-distincts": Command(rollups.estimate_distincts),
    "train-time-model": Command(synthesis_time.backtest_time_model),
    "train-risk-model": Command(failure_risk.backtest_risk_model),
    "train-emotion-model": Command(suggestions.EMOTION_SUGGESTER.backtest),
    "train-language-model": Command(suggestions.LANGUAGE_SUGGESTER.backtest),
    "predict-time": Command(
        synthesis_time.predict_time, {"requests": _batch_source(schemas.EVENT)}
    ),
    "predict-risk": Command(
        failure_risk.predict_risk, {"calls": _batch_source(schemas.CALL)}
    ),
    "suggest-emotion": Command(
        suggestions.EMOTION_SUGGESTER.suggest, _BATCH_QUEUE_SOURCES
    ),
    "suggest-language": Command(
        suggestions.LANGUAGE_SUGGESTER.suggest, _BATCH_QUEUE_SOURCES
    ),
    "stream-analytics": Command(reports.start_analytics, {"events": stream_events}),
    "stream-minute-counts": Command(
        reports.start_minute_counts, _MINIMAL_EVENT_SOURCES
    ),
    "stream-landing": Command(start_event_landing, {"lines": watch_event_lines}),
    "stream-synthesis": Command(start_synthesis, _STREAM_QUEUE_SOURCES),
    "stream-snapshot": Command(summaries.start_live_snapshot, _EVENT_SOURCES),
    "stream-minute-metrics": Command(reports.start_minute_metrics, _EVENT_SOURCES),
    "stream-punctual-metrics": Command(reports.start_punctual_metrics, _EVENT_SOURCES),
    "stream-words": Command(reports.start_word_frequency, _EVENT_SOURCES),
    "stream-heavy-words": Command(summaries.start_heavy_words, _EVENT_SOURCES),
    "stream-lengths": Command(reports.start_length_distribution, _EVENT_SOURCES),
    "stream-load": Command(reports.start_sliding_load, _EVENT_SOURCES),
    "stream-sessions": Command(calls.start_client_sessions, _CALL_SOURCES),
    "stream-rate-alerts": Command(calls.start_rate_alerts, _CALL_SOURCES),
    "stream-timeouts": Command(
        calls.start_reply_matching, _CALL_SOURCES | _REPLY_SOURCES
    ),
    "stream-incidents": Command(
        calls.start_host_incidents, _CALL_SOURCES | _REPLY_SOURCES
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per entry in `COMMANDS`."""
    summary = __doc__.splitlines()[0]
    parser = argparse.ArgumentParser(
        "speechlog", description=summary, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        doc = inspect.getdoc(command.function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        if command.returns_unwritten_table:
            subparser.add_argument(
                "--output", help="a folder to write the whole result to"
            )
        if command.is_stream:
            subparser.add_argument(
                "--watch",
                action="append",
                metavar="NAME=VALUE",
                help=_STREAM_OPTION_HELP,
            )
        for parameter in command.signature.parameters.values():
            if parameter.name == "sink":
                subparser.add_argument("--sink", choices=_SINKS, default="console")
            elif dataclasses.is_dataclass(parameter.default):
                for field in _get_non_mapping_fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            elif parameter.name != "spark":
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Show a DataFrame result, or block until a stream ends or is interrupted."""
    args = vars(build_parser().parse_args(argv))
    command = COMMANDS[args["command"]]
    parameters = command.signature.parameters.values()
    result = command.function(
        *[_resolve_argument(command, parameter, args) for parameter in parameters]
    )
    if command.returns_unwritten_table and args["output"]:
        result = publish(result, args["output"])
    if isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, StreamJob):
        try:
            result.wait()
        except KeyboardInterrupt:
            print("Stopped. The same command resumes from the checkpoints.")


def _get_non_mapping_fields(settings: object) -> list[dataclasses.Field]:
    fields = dataclasses.fields(settings)
    return [field for field in fields if get_origin(field.type) is not Mapping]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: object
) -> None:
    kwargs: dict[str, Any] = {"default": default, "help": "default: %(default)s"}
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    if name == "engine":
        kwargs |= {"type": pkgutil.resolve_name, "metavar": "MODULE:FACTORY"}
    elif annotation is bool:
        kwargs["action"] = "store_true"
    elif get_origin(annotation) is Sequence:
        kwargs |= {"nargs": "+", "help": "@FILE stands for the lines of a file"}
    elif get_origin(annotation) is Literal:
        kwargs["choices"] = get_args(annotation)
    elif int in (annotation, *get_args(annotation)):
        kwargs["type"] = int
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _resolve_argument(
    command: Command, parameter: inspect.Parameter, args: Mapping[str, Any]
) -> object:
    name = parameter.name
    if name == "spark":
        return build_session()
    if name == "sink":
        return _SINKS[args["sink"]](args["output"])
    if name in command.sources:
        options = dict(option.split("=", 1) for option in args.get("watch") or [])
        return command.sources[name](build_session(), args[name], **options)
    if dataclasses.is_dataclass(parameter.default):
        overrides = {
            field.name: args[field.name]
            for field in _get_non_mapping_fields(parameter.default)
        }
        return dataclasses.replace(parameter.default, **overrides)
    return args[name]
