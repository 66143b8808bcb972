"""Command-line interface for the producer, analyzer, live tables and batch jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import AnalysisException

from moodline.catalog import jobs, live_tables
from moodline.plans.cells import export_cells, read_dump
from moodline.plans.landing import replay_landing
from moodline.plans.store import backfill, rescore
from moodline.session import build_session
from moodline.settings import AnalyzerSettings, ProducerSettings, SettingsError
from moodline.sources.tables import Tables
from moodline.sources.topics import read_topics, parse_topic_names
from moodline.sources.word_lists import WordListError, WordLists
from moodline.storage.manifest import RETENTION, Manifest
from moodline.storage.sentiment import ResultLog, SentimentTable
from moodline.streaming.analyzer import Analyzer
from moodline.streaming.job import BATCH_SECONDS, await_all
from moodline.streaming.producer import Producer

_LISTS_HELP = (
    "a folder of pos.txt, neg.txt and stop.txt, or a Parquet table of the three lists"
)
_DATA_HELP = "the folder that holds tweets.parquet and the other tables"
_DRAIN_HELP = "stop once the source is read"


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("moodline").setLevel(logging.INFO)
    try:
        options.action(options)
    except (SettingsError, WordListError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        parser.exit(1, f"{parser.prog}: {error.getMessage()}\n")


def _produce(options: argparse.Namespace) -> None:
    """Read the raw feed as a stream, and show or publish the statuses that match a keyword."""
    settings = ProducerSettings.load(options.settings, **dict(options.overrides))
    Producer(build_session(settings.app_name, settings.master), settings).run(
        options.drain
    )


def _analyze(options: argparse.Namespace) -> None:
    """Read the topics as a stream, score the English statuses, and print or store the results."""
    settings = AnalyzerSettings.load(options.settings, **dict(options.overrides))
    Analyzer(build_session(settings.app_name, settings.master), settings).run(
        options.drain
    )


def _backfill(options: argparse.Namespace) -> None:
    """Score a Parquet archive of tweets and load it into the sentiment table."""
    spark = build_session("moodline-backfill")
    backfill(
        spark, options.archive, WordLists.load(spark, options.word_lists), options.table
    )


def _replay(options: argparse.Namespace) -> None:
    """Score a landing directory of JSON Lines files, overwriting each processed day's output."""
    spark = build_session("moodline-replay")
    word_lists = WordLists.load(spark, options.word_lists)
    replay_landing(spark, options.landing, options.output, word_lists, options.days)


def _rescore(options: argparse.Namespace) -> None:
    """Rescore the sentiment table with new word lists."""
    table = _open_existing_table(options.table)
    changed_df = rescore(table, WordLists.load(table.spark, options.word_lists))
    changed_df.groupBy("old_sentiment", "sentiment").count().show()


def _show(options: argparse.Namespace) -> None:
    """Print the results for the given tweet ids, or the first rows of the sentiment table."""
    table = _open_existing_table(options.table)
    if not options.ids:
        table.results().show(truncate=60)
        return
    ids_df = table.spark.createDataFrame(
        [(id_,) for id_ in options.ids], "tweet_id bigint"
    )
    table.lookup(ids_df).show(len(options.ids), truncate=False)


def _export(options: argparse.Namespace) -> None:
    """Write the sentiment table as sorted wide-column cells, ready for a bulk load."""
    export_cells(_open_existing_table(options.table).results(), options.output)


def _decode(options: argparse.Namespace) -> None:
    """Decode a dump of versioned wide-column cells into a Parquet table of results."""
    read_dump(build_session("moodline-decode"), options.dump).write.parquet(
        options.output
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact the sentiment table into fewer files, dropping superseded results."""
    table = _open_existing_table(options.table)
    if options.large:
        table.compact_large()
    else:
        table.compact()


def _compact_log(options: argparse.Namespace) -> None:
    """Compact result log entries older than a cutoff time, keeping only the latest per tweet."""
    log = ResultLog(build_session("moodline-table"), options.log)
    if not log.segments():
        raise FileNotFoundError(f"there is no result log at {options.log}")
    log.drop_superseded(options.before)


def _unused(options: argparse.Namespace) -> None:
    """Print the paths that a table no longer needs, in deletion order."""
    manifest = Manifest(build_session("moodline-table"), options.table)
    for path in manifest.unused_paths(options.retention):
        print(path)


def _live(options: argparse.Namespace) -> None:
    """Stream updates into a live table, resuming from its checkpoint, or print its contents."""
    tables = Tables(build_session(f"moodline-{options.name}"), options.data_dir)
    table_cls = live_tables()[options.name]
    if table_cls.source != "topic_messages" and (options.source or options.topics):
        raise SettingsError(
            f"{options.name} reads {table_cls.source}, not message topics"
        )
    job = table_cls.open(tables, options.folder)
    if options.show:
        job.read().show(truncate=60)
        return
    if options.compact:
        job.compact()
        return
    reader_options = job.reader_options(dict(options.reader_options))
    if options.source or options.topics:
        source = options.source or tables.path(table_cls.source)
        topics = parse_topic_names(options.topics) if options.topics else None
        stream = read_topics(tables.spark, source, topics, options=reader_options)
    else:
        stream = tables.stream(table_cls.source, reader_options)
    await_all([job.start(stream, None if options.drain else options.interval)])


def _list(options: argparse.Namespace) -> None:
    """List the built-in jobs or the live tables."""
    for name, job in (live_tables() if options.live else jobs()).items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a built-in job on a directory of input tables, and print or save its result."""
    job = jobs()[options.job]
    parameters = dict(options.parameters)
    allowed = list(inspect.signature(job).parameters)[2:]
    if not parameters.keys() <= set(allowed):
        raise SettingsError(
            f"the parameters of {options.job} are: {', '.join(allowed) or 'none'}"
        )
    result_df = job(
        build_session(f"moodline-{options.job}"), options.data_dir, **parameters
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _open_existing_table(path: str) -> SentimentTable:
    table = SentimentTable(build_session("moodline-table"), path)
    if not table.segments():
        raise FileNotFoundError(f"there is no sentiment table at {path}")
    return table


def _parse_assignment(argument: str) -> tuple[str, object]:
    """Parse NAME=VALUE, reading the value as TOML and falling back to a plain string."""
    name, raw_value = argument.split("=", 1)
    try:
        return name, tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, raw_value


def _parse_timestamp(argument: str) -> datetime:
    timestamp = datetime.fromisoformat(argument)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_hours(argument: str) -> timedelta:
    return timedelta(hours=float(argument))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moodline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    def add_kv_option(
        command: argparse.ArgumentParser, flag: str, dest: str, help_text: str
    ) -> None:
        repeatable = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
        command.add_argument(
            flag, dest=dest, type=_parse_assignment, help=help_text, **repeatable
        )

    for subparser in (
        add_command("produce", _produce),
        add_command("analyze", _analyze),
    ):
        subparser.add_argument(
            "settings", nargs="?", help="a TOML file; see moodline/conf"
        )
        add_kv_option(
            subparser, "--set", "overrides", "a setting in place of the file's"
        )
        subparser.add_argument("--drain", action="store_true", help=_DRAIN_HELP)

    live = add_command("live", _live)
    live.add_argument(
        "name", choices=live_tables(), metavar="name", help="see `list --live`"
    )
    live.add_argument("data_dir", help=_DATA_HELP)
    live.add_argument("folder", help="where the table and its checkpoint are kept")
    live.add_argument(
        "--source", help="kafka://host:9092 or a topic folder, to read instead"
    )
    live.add_argument(
        "--topics", help="a comma list of topics; all are read without it"
    )
    add_kv_option(
        live, "--option", "reader_options", "an option for Spark's stream reader"
    )
    live.add_argument(
        "--interval", type=float, default=BATCH_SECONDS, help="seconds per batch"
    )
    live.add_argument("--drain", action="store_true", help=_DRAIN_HELP)
    live.add_argument(
        "--show", action="store_true", help="only print the table's first rows"
    )
    live.add_argument(
        "--compact", action="store_true", help="only merge the table's large files"
    )

    backfill_parser = add_command("backfill", _backfill, "archive", "table")
    backfill_parser.add_argument("--word-lists", help=_LISTS_HELP)

    replay = add_command("replay", _replay, "landing", "output")
    replay.add_argument("--word-lists", help=_LISTS_HELP)
    replay.add_argument(
        "--days", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )

    add_command("rescore", _rescore, "table").add_argument(
        "word_lists", help=_LISTS_HELP
    )
    add_command("show", _show, "table").add_argument(
        "ids", nargs="*", type=int, metavar="tweet_id"
    )
    add_command("export", _export, "table", "output")
    add_command("decode", _decode, "dump", "output")
    add_command("compact", _compact, "table").add_argument(
        "--large",
        action="store_true",
        help="leave the small files to the running analyzer",
    )
    add_command("compact-log", _compact_log, "log").add_argument(
        "before",
        type=_parse_timestamp,
        help="an ISO date or time, in UTC unless it says otherwise",
    )
    add_command("unused", _unused, "table").add_argument(
        "--retention",
        type=_parse_hours,
        default=RETENTION,
        metavar="HOURS",
        help="longer than any read or write of the table takes; a day by default",
    )

    add_command("list", _list).add_argument(
        "--live", action="store_true", help="list the live tables"
    )
    run = add_command("run", _run)
    run.add_argument(
        "job", choices=jobs(), metavar="job", help="a name from `moodline list`"
    )
    run.add_argument("data_dir", help=_DATA_HELP)
    run.add_argument("--output", help="a new Parquet folder for the result")
    add_kv_option(
        run,
        "--set",
        "parameters",
        "a job parameter: holdout_start=2024-03-10T00:00:00Z",
    )
    return parser
