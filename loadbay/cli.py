"""Command-line interface. Each command maps to a library function and takes its parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadbay.jobs import (
    archive,
    erasure,
    exports,
    inbox,
    landed,
    payloads,
    summaries,
    upkeep,
)
from loadbay.learning import codec_choice, error_groups, order_lines, volume
from loadbay.operators import audit
from loadbay.plans import get_all_plans
from loadbay.reports import errors, feeds, files, orders, sales, sketches
from loadbay.session import build_session
from loadbay.sinks import catalog
from loadbay.sinks.destination import InvalidRecordError
from loadbay.sinks.tables import Table
from loadbay.sources.schema_files import SchemaError
from loadbay.streaming import loaders, matching, monitors, silence
from loadbay.streaming.runner import DRAIN_TRIGGER, Feeds


def run_plan(spark: SparkSession, plan: str, snapshot: str) -> DataFrame:
    """Run a report on a snapshot folder, or dry-run a job against it in a scratch workspace."""
    return get_all_plans()[plan](spark, snapshot)


COMMANDS: dict[str, Callable] = {
    "extract-sales": exports.extract_sales,
    "count-words": exports.write_word_counts,
    "reload-orders": exports.reload_orders,
    "backfill-orders": exports.backfill_orders,
    "export-orders": exports.export_orders,
    "reload-from-inbox": inbox.reload_from_inbox,
    "sync-bucket": inbox.sync_bucket,
    "load-whole-files": inbox.load_whole_files,
    "land-lines": inbox.land_lines,
    "archive-inbox": inbox.archive_inbox,
    "rebuild-orders": archive.rebuild_orders,
    "compact-archive": archive.compact_archive,
    "watch-inbox": loaders.watch_inbox,
    "load-text": loaders.load_text_messages,
    "load-packed": loaders.load_packed_messages,
    "load-packed-once": loaders.load_each_message_once,
    "load-all-feeds": loaders.load_all_feeds,
    "land-deliveries": loaders.land_deliveries,
    "replay-day": landed.replay_day,
    "track-category-totals": monitors.track_category_totals,
    "track-error-rate": monitors.track_error_rate,
    "track-current-orders": monitors.track_current_orders,
    "track-sessions": monitors.track_sessions,
    "track-cross-feed-matches": matching.track_cross_feed_matches,
    "track-silences": silence.track_silences,
    "silence-alerts": silence.silence_alerts,
    "migrate": upkeep.migrate_to_schema,
    "upsert-orders": upkeep.upsert_orders,
    "dedupe-orders": upkeep.dedupe_orders,
    "erase-orders": erasure.erase_orders,
    "compact-table": upkeep.compact_table,
    "unify-feeds": upkeep.unify_feeds,
    "replay-dead-letters": upkeep.replay_dead_letters,
    "compress-column": payloads.compress_column,
    "compress-and-verify": payloads.compress_and_verify,
    "recompress-backlog": payloads.recompress_backlog,
    "rescue-payloads": payloads.rescue_payloads,
    "publish-orders": payloads.publish_orders,
    "sketch-orders": summaries.sketch_daily_orders,
    "sketch-order-ids": summaries.sketch_order_ids,
    "distinct-orders": sketches.distinct_orders,
    "screen-order-ids": sketches.screen_order_ids,
    "preview-load": files.preview_load,
    "audit-counts": audit.daily_counts,
    "daily-revenue": sales.daily_revenue,
    "top-products": sales.top_products,
    "bought-together": sales.bought_together,
    "order-totals": orders.order_totals,
    "category-rollup": orders.category_rollup,
    "profile-orders": orders.column_profile,
    "reload-diff": orders.reload_diff,
    "silent-defaults": orders.silent_defaults,
    "silent-losses": feeds.silent_losses,
    "field-drift": feeds.field_drift,
    "sample-lines": feeds.sample_lines,
    "codec-usage": feeds.codec_usage,
    "publisher-scorecard": feeds.publisher_scorecard,
    "payload-sizes": sketches.payload_size_quantiles,
    "triage": errors.triage,
    "poison-payloads": errors.poison_payloads,
    "group-errors": error_groups.group_by_cause,
    "learn-profit": order_lines.learn_profit,
    "learn-sub-category": order_lines.learn_sub_category,
    "learn-unusual": order_lines.learn_unusual,
    "learn-codec-choice": codec_choice.learn_codec_choice,
    "forecast-volume": volume.forecast_next_week,
    "run": run_plan,
}

_ARGUMENT_HELP = {
    "source": "a file, folder or glob; for messages, a folder of Parquet files or kafka://host:port/topic",
    "bucket": "the folder that holds input_data/ and archive/",
    "table": "the table's folder, or a qualified catalog name such as shop.orders",
    "store": "the folder that land-deliveries writes",
    "day": "a UTC date such as 2024-03-12",
    "output": "the folder to write",
    "state": "the folder for the job's journal",
    "model": "the folder for the model and its report",
    "pattern": "which files to take, relative to the bucket",
    "errors": "the folder of the error table; by default it lies beside the output",
    "strict": "fail at the first invalid record instead of quarantining it",
    "append": "add to the table instead of replacing its rows",
    "schema_file": "a JSON file that declares the table's columns",
    "fill_extra": "fill further string columns of the schema from keys of the same name",
    "audit": "keep every line seen and row made in an audit table",
    "trigger": f"how often to look for input, or '{DRAIN_TRIGGER}' to take what is there and stop",
    "codec": "plain, five_bit, huffman or gzip; by default the shortest for each row",
}


def _add_arguments(subparser: argparse.ArgumentParser, function: Callable) -> None:
    signature = inspect.signature(function)
    for name, parameter in signature.parameters.items():
        default = parameter.default
        if parameter.annotation is SparkSession:
            continue
        if parameter.annotation is DataFrame:
            subparser.add_argument(name, help="a table, or a Parquet file or folder")
        elif name == "plan":
            subparser.add_argument(
                name,
                choices=sorted(get_all_plans()),
                metavar=name,
                help="one of %(choices)s",
            )
        elif default is parameter.empty:
            subparser.add_argument(name, help=_ARGUMENT_HELP.get(name))
        else:
            kwargs = {"type": str if default is None else type(default)}
            if isinstance(default, bool):
                kwargs = {"action": argparse.BooleanOptionalAction}
            help_text = _ARGUMENT_HELP.get(name, "") + (
                "" if default is None else " (default: %(default)s)"
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
            )
    if signature.return_annotation is DataFrame:
        subparser.add_argument(
            "--save-as",
            help="store the result in this table instead of showing its first rows",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loadbay", description="Load sales and order records into tables, on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        _add_arguments(
            commands.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            function,
        )
    return parser


def _read_table_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    if catalog.is_catalog_name(path):
        return (
            spark.read.parquet(path) if path.endswith(".parquet") else spark.table(path)
        )
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    function = COMMANDS[args.command]
    kwargs = {}
    for name, parameter in inspect.signature(function).parameters.items():
        value = spark if parameter.annotation is SparkSession else getattr(args, name)
        kwargs[name] = (
            _read_table_or_parquet(spark, value)
            if parameter.annotation is DataFrame
            else value
        )

    match function(**kwargs):
        case StreamingQuery() as query:
            query.awaitTermination()
        case Feeds() as running_feeds:
            running_feeds.wait()
        case DataFrame() as result_df if args.save_as:
            Table(spark, args.save_as).replace(result_df)
        case DataFrame() as result_df:
            result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    try:
        execute(build_session(), args)
    except (
        InvalidRecordError,
        SchemaError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        raise SystemExit(f"loadbay {args.command}: {error}") from error
