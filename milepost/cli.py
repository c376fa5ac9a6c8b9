"""The ``milepost`` command. Brokers, topics and storage come from the environment."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from milepost.config import Settings
from milepost.feeds import (
    EMERGENCY,
    FEEDS,
    FEEDS_BY_NAME,
    GPS,
    TRAFFIC,
    VEHICLE,
    WEATHER,
    Feed,
)
from milepost.plans import publishing, upkeep
from milepost.plans.recovery import Recovery
from milepost.registry import all_queries
from milepost.research import answers, chat, notes
from milepost.research.agent import Agent
from milepost.research.retrieval import SEARCH_HITS
from milepost.session import build_session, connector_packages
from milepost.sources import catalog
from milepost.sources.broker import KafkaBroker
from milepost.sources.tables import (
    FOLDER_SETTING,
    read_feed,
    read_feeds,
    read_table,
    stream_feed,
)
from milepost.streaming import (
    alerts,
    ingest,
    lateness,
    live,
    monitoring,
    repeats,
    windows,
)
from milepost.streaming.outbox import DEFAULT_PARTITIONS, publish_streams
from milepost.streaming.quarantine import DEAD_LETTERS, start_quarantine
from milepost.streaming.runner import Job, Store, supervise


@dataclass(frozen=True)
class CommandContext:
    """The Spark session, settings and parsed arguments passed to a command handler."""

    spark: SparkSession
    settings: Settings
    options: argparse.Namespace

    @property
    def store(self) -> Store:
        return self.settings.store

    @property
    def data_dir(self) -> str:
        return self.options.data or self.store.data_root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stored(self, feed: Feed) -> DataFrame:
        return read_feed(self.spark, self.data_dir, feed)

    def streamed(self, feed: Feed) -> DataFrame:
        return stream_feed(self.spark, self.data_dir, feed)

    def messages(self) -> DataFrame:
        return self.settings.broker.stream(
            self.spark, list(self.settings.topics.values())
        )

    def backlog(self, feed: Feed) -> DataFrame:
        return self.settings.broker.read(self.spark, [self.settings.topics[feed]])

    def deliver(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(self.options.rows, truncate=60)


_MESSAGE_STREAMS: dict[str, Callable[[CommandContext], Job]] = {
    "delivery-report": lambda c: monitoring.start_delivery_report(
        c.messages(), c.store
    ),
    "late-split": lambda c: lateness.start_late_split(c.messages(), c.store),
}
STREAMS: dict[str, Callable[[CommandContext], Job]] = {
    **_MESSAGE_STREAMS,
    "gps-records": lambda c: repeats.start_dedup(c.streamed(GPS), c.store),
    "hourly-speed": lambda c: windows.start_hourly_speed(c.streamed(GPS), c.store),
    "air-quality": lambda c: windows.start_sliding_air_quality(
        c.streamed(WEATHER), c.store
    ),
    "device-sessions": lambda c: windows.start_device_sessions(
        c.streamed(VEHICLE), c.store
    ),
    "whole-ticks": lambda c: windows.start_merged_ticks(
        {f: c.streamed(f) for f in FEEDS}, c.store
    ),
    "device-states": lambda c: live.start_device_states(c.streamed(VEHICLE), c.store),
    "incident-counts": lambda c: live.start_incident_counts(
        c.streamed(EMERGENCY), c.store
    ),
    "incident-states": lambda c: live.start_incident_states(
        c.streamed(EMERGENCY), c.store
    ),
    "incident-frames": lambda c: alerts.start_incident_frames(
        c.streamed(EMERGENCY), c.streamed(TRAFFIC), c.store
    ),
    "speeding-alerts": lambda c: alerts.start_speeding_alerts(
        c.streamed(GPS), c.stored(VEHICLE), c.store
    ),
}


def _run_query(call: CommandContext) -> None:
    """Run a named query over the tables of a data folder."""
    call.deliver(all_queries()[call.options.query](call.spark, call.data_dir))


def _ingest(call: CommandContext) -> None:
    """Stream the topics into their tables, resuming from the checkpoints."""
    topics = {
        f: topic
        for f, topic in call.settings.topics.items()
        if f.name in call.options.feeds
    }
    start_jobs = start_quarantine if call.options.quarantine else ingest.start_feeds
    supervise(start_jobs(call.spark, replace(call.settings, topics=topics)))


def _stream(call: CommandContext) -> None:
    """Run streaming jobs concurrently, resuming from their checkpoints."""
    supervise(STREAMS[name](call) for name in call.options.jobs)


def _publish(call: CommandContext) -> None:
    """Publish the stored feeds to their topics."""
    tables = read_feeds(call.spark, call.data_dir)
    broker = call.settings.broker
    topics = call.settings.topics
    publishing.publish(
        call.spark, tables, broker, topics, until_arrival=call.options.until_arrival
    )


def _forward(call: CommandContext) -> None:
    """Publish feed records added since the last run, and report the results per partition."""
    feed_streams = {feed: call.streamed(feed) for feed in FEEDS}
    report_df = publish_streams(
        call.spark, feed_streams, call.settings, call.options.partitions
    )
    call.deliver(report_df.orderBy("topic", "partition_no"))
    if not report_df.filter("error IS NOT NULL").isEmpty():
        raise SystemExit("some messages were refused; the next run will send them")


def _crawl(call: CommandContext) -> None:
    """Register each subfolder of the data folder as a table, and describe the tables."""
    options = call.options
    catalog_path = options.catalog or f"{call.store.root}/catalog"
    table_names = catalog.crawl(
        call.spark, call.data_dir, options.database, catalog_path
    )
    call.deliver(catalog.describe_tables(call.spark, options.database, table_names))


def _run_sql(call: CommandContext) -> None:
    """Run a SQL statement against a saved catalog, or crawl the data first if none is given."""
    if call.options.catalog:
        catalog.load(call.spark, call.options.catalog, call.options.database)
    else:
        catalog.crawl(call.spark, call.data_dir, call.options.database)
    call.spark.catalog.setCurrentDatabase(call.options.database)
    call.deliver(call.spark.sql(call.options.statement))


def _compact(call: CommandContext) -> None:
    """Write deduplicated, date-partitioned copies of the feeds, overwriting earlier copies."""
    upkeep.compact(
        call.spark, read_feeds(call.spark, call.data_dir), call.options.target
    )


def _replay_dead_letters(call: CommandContext) -> None:
    """Replay dead letters into copies of the stored feeds, using the topic routing table."""
    recovery = Recovery(call.spark, call.options.target)
    recovery.start_from(read_feeds(call.spark, call.data_dir))
    recovery.replay(call.table(DEAD_LETTERS), call.table("topic_routes"))
    call.deliver(recovery.quarantined.read().groupBy("feed", "verdict").count())


def _merge(call: CommandContext) -> None:
    """Merge a replayed topic into a copy of its stored table."""
    feed = FEEDS_BY_NAME[call.options.feed]
    target_path = f"{call.options.target}/{feed.name}"
    upkeep.merge_replay(call.stored(feed), call.backlog(feed), feed, target_path)


def _summarize(call: CommandContext) -> None:
    """Update the daily device summary; the first run backfills it from the stored feed."""
    summary = upkeep.DailySummary(call.spark, call.options.target)
    if not summary.days.folders():
        summary.fold_in(call.stored(VEHICLE))
    summary.fold_in_messages(call.backlog(VEHICLE))


def _research(call: CommandContext) -> None:
    """Run the research agent on the stored questions."""
    options = call.options
    if options.model:
        responder = chat.LiveResponder(
            chat.HostedModel(*options.model), options.requests_per_task
        )
    else:
        responder = chat.ReplayResponder(call.table("model_replies"))
    limits = options.most_steps or None, options.search_hits
    agent = Agent(call.table("articles"), options.target, responder, *limits)
    call.deliver(agent.research(call.table("agent_runs"), call.table("agent_turns")))


def _decode_responses(call: CommandContext) -> None:
    """Decode the stored raw responses into a table of answers and a table of errors."""
    decoded_df = answers.decode_responses(call.table("agent_runs"))
    call.deliver(
        answers.store_answers(decoded_df, call.options.target).groupBy("status").count()
    )


def _save(call: CommandContext) -> None:
    """Append the text of each stored save tool call to a research log."""
    notes.execute_save_calls(call.table("agent_turns"), call.options.log)


def _read_notes(call: CommandContext) -> None:
    """Read a research log (a text file or a folder of text files) as a table of notes."""
    call.deliver(notes.read_log(call.spark, call.options.log))


def _build_parser() -> argparse.ArgumentParser:
    input_args, output_args, target_args, catalog_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_args.add_argument(
        "--data", help="folder of the tables (default: what ingest writes)"
    )
    output_args.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    target_args.add_argument(
        "--target", required=True, help="folder for the job's tables"
    )
    catalog_args.add_argument("--database", default="milepost")
    catalog_args.add_argument("--catalog", help="folder of the saved table definitions")

    parser = argparse.ArgumentParser("milepost", description=__doc__.replace("``", ""))
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        handler=None
    )

    def add_command(
        name: str, handler: Callable[[CommandContext], None], *parents
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("run", _run_query, input_args, output_args).add_argument(
        "query", choices=all_queries(), metavar="query"
    )
    ingest_group = add_command("ingest", _ingest).add_mutually_exclusive_group()
    ingest_group.add_argument(
        "--feeds", nargs="+", choices=FEEDS_BY_NAME, default=list(FEEDS_BY_NAME)
    )
    ingest_group.add_argument(
        "--quarantine", action="store_true", help="set bad messages aside"
    )
    add_command("stream", _stream, input_args).add_argument(
        "jobs", nargs="+", choices=STREAMS
    )
    add_command("publish", _publish, input_args).add_argument(
        "--until-arrival",
        action="store_true",
        help="stop each device at its first arrival",
    )
    add_command("forward", _forward, input_args, output_args).add_argument(
        "--partitions",
        type=int,
        default=DEFAULT_PARTITIONS,
        help="partitions of each topic",
    )
    add_command("crawl", _crawl, input_args, catalog_args, output_args)
    add_command("sql", _run_sql, input_args, catalog_args, output_args).add_argument(
        "statement"
    )
    add_command("compact", _compact, input_args, target_args)
    add_command("merge", _merge, input_args, target_args).add_argument(
        "feed", choices=FEEDS_BY_NAME
    )
    add_command("recover", _replay_dead_letters, input_args, target_args, output_args)
    add_command("summarize", _summarize, input_args, target_args)
    research_parser = add_command(
        "research", _research, input_args, target_args, output_args
    )
    research_parser.add_argument(
        "--model", nargs=2, metavar=("URL", "NAME"), help="default: play model_replies"
    )
    research_parser.add_argument("--requests-per-task", type=int, default=1)
    research_parser.add_argument("--search-hits", type=int, default=SEARCH_HITS)
    research_parser.add_argument(
        "--most-steps",
        type=int,
        default=50,
        help="end runs as step_limit after this; 0 for never",
    )
    add_command("decode", _decode_responses, input_args, target_args, output_args)
    add_command("save", _save, input_args).add_argument("log")
    add_command("notes", _read_notes, output_args).add_argument("log")
    return parser


def _build_spark_conf(
    settings: Settings, options: argparse.Namespace
) -> dict[str, str]:
    option_values = vars(options)
    uses_broker = options.handler in (
        _ingest,
        _publish,
        _forward,
        _merge,
        _summarize,
    ) or any(job in _MESSAGE_STREAMS for job in option_values.get("jobs", ()))
    paths = [settings.store.root, settings.store.checkpoint_root]
    paths += [option_values.get(name) for name in ("data", "target", "output", "log")]
    uses_kafka = uses_broker and isinstance(settings.broker, KafkaBroker)
    return {
        **connector_packages(uses_kafka, filter(None, paths)),
        **{
            FOLDER_SETTING.format(table=f.name): topic
            for f, topic in settings.topics.items()
        },
        **dict(setting.split("=", 1) for setting in options.conf),
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.handler is None:
        lines = [
            f"{name:31}{query.__doc__.splitlines()[0]}"
            for name, query in all_queries().items()
        ]
        print("\n".join(lines).replace("``", ""))
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    settings = Settings.from_environment()
    options.handler(
        CommandContext(
            build_session(_build_spark_conf(settings, options)), settings, options
        )
    )
