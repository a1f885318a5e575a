"""Command-line interface for signal runs, backfills, streaming jobs, compaction and predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from strikeline.config import RunConfig, with_overrides
from strikeline.functions.clock import to_exchange_time
from strikeline.jobs.compaction import compact_folder
from strikeline.jobs.importing import ImportedData
from strikeline.jobs.signal_run import (
    DOCUMENT_NAME,
    backfill,
    get_month_end_times,
    run_on_folder,
)
from strikeline.plans import (
    features,
    forecasts,
    indicators,
    market_data,
    models,
    options,
    snapshots,
)
from strikeline.session import build_session
from strikeline.sources.inputs import VOL_INDEX_SYMBOL, Market
from strikeline.sources.tables import save_table
from strikeline.streaming.alerts import SignalAlerts
from strikeline.streaming.bars import ClosedBars, IndexAlignment, NewestBars, TickBars
from strikeline.streaming.indicators import (
    BarScoring,
    ChampionScoring,
    CurrentIndicators,
)
from strikeline.streaming.signals import BoardStatus, LiveSignals, SignalRefresh

STREAM_JOBS = {
    "refresh": SignalRefresh,
    "tick-bars": TickBars,
    "closed-bars": ClosedBars,
    "newest-bars": NewestBars,
    "index-alignment": IndexAlignment,
    "indicators": CurrentIndicators,
    "bar-scores": BarScoring,
    "champion-scores": ChampionScoring,
    "live-signals": LiveSignals,
    "signal-alerts": SignalAlerts,
    "board-status": BoardStatus,
}

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        market_data,
        indicators,
        features,
        models,
        forecasts,
        options,
        snapshots,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    _publish(spark, args.input, args)


def _publish(spark: SparkSession, data_dir: str, args: argparse.Namespace) -> None:
    output = run_on_folder(spark, data_dir, args.output, args.as_of, args.config)
    output.decisions().groupBy("status").count().orderBy("status").show(truncate=False)
    print(f"Published {args.output}/{DOCUMENT_NAME}")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    market = Market.read(spark, args.input)
    as_of_times = args.as_of or get_month_end_times(market.bars)
    backfill(market, args.output, as_of_times, args.config, repeat=args.repeat)
    print(f"{len(set(as_of_times))} runs are archived under {args.output}")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAM_JOBS[args.job].over(spark, args.input, args.output, args.config)
    if args.once:
        job.catch_up(job.source(args.input))
        print(f"The tables under {args.output} are up to date")
    else:
        job.start(job.source(args.input), args.every).awaitTermination()


def _import_files(spark: SparkSession, args: argparse.Namespace) -> None:
    data = ImportedData(spark, args.output)
    data.add_files(args.input, args.index_symbol, args.multi_line)
    print(
        f"{data.bars.read().count()} bars are stored, and {data.quarantine.read().count()} rows in quarantine"
    )
    if args.run:
        _publish(spark, args.output, args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    retired = compact_folder(spark, args.input, args.as_of, args.config.lookback_days)
    print(
        f"The tables under {args.input} are compact. {len(retired)} folders are no longer read:",
        *retired,
        sep="\n",
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    kwargs = {"output_dir": args.output, "config": args.config}
    params = inspect.signature(query).parameters
    result = query(
        spark,
        args.input,
        **{name: value for name, value in kwargs.items() if name in params},
    )
    if args.output:
        save_table(result, f"{args.output}/{args.name}")
    else:
        result.show(truncate=False)


def _moment(text: str) -> datetime:
    try:
        return to_exchange_time(datetime.fromisoformat(text))
    except ValueError as exc:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a time like '2025-11-07 15:25'"
        ) from exc


def _config(path: str) -> RunConfig:
    try:
        return with_overrides(
            RunConfig(), tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strikeline", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default whatever spark-submit or Spark's settings say",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, summary: str, choices: dict | None = None
    ) -> argparse.ArgumentParser:
        epilog = "\n".join(
            f"  {choice:28} {_summary(obj)}" for choice, obj in (choices or {}).items()
        )
        formatter = argparse.RawDescriptionHelpFormatter
        sub = commands.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=epilog,
            formatter_class=formatter,
        )
        sub.add_argument("--input", required=True, help="folder to read from")
        if action is not _compact:
            sub.add_argument(
                "--output", required=action is not _query, help="folder to write to"
            )
        sub.set_defaults(action=action)
        return sub

    run_cmd = add_command(
        "run", _run, "refit every model and publish the ranked signals"
    )
    run_cmd.add_argument(
        "--as-of",
        type=_moment,
        help="exchange time of the run (default: the newest bar)",
    )

    backfill_cmd = add_command(
        "backfill",
        _backfill,
        "repeat the run for past times, going on where an earlier call stopped",
    )
    backfill_cmd.add_argument(
        "--as-of",
        type=_moment,
        nargs="+",
        help="exchange times (default: each month's last bar)",
    )
    backfill_cmd.add_argument(
        "--repeat", action="store_true", help="also redo runs that are finished"
    )

    stream_cmd = add_command(
        "stream", _stream, "keep tables current from arriving files", STREAM_JOBS
    )
    stream_cmd.add_argument(
        "job", choices=STREAM_JOBS, metavar="job", help="one of those listed below"
    )
    stream_cmd.add_argument(
        "--every", default="5 minutes", help="refresh interval (default: %(default)s)"
    )
    stream_cmd.add_argument(
        "--once", action="store_true", help="catch up with what is there, then stop"
    )

    import_cmd = add_command(
        "import", _import_files, "merge CSV and JSON provider files into a data folder"
    )
    import_cmd.add_argument(
        "--index-symbol",
        default=VOL_INDEX_SYMBOL,
        help="the volatility index (default: %(default)s)",
    )
    import_cmd.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted CSV fields may span lines; a task per file",
    )
    import_cmd.add_argument(
        "--run", action="store_true", help="then publish signals into the same folder"
    )
    import_cmd.set_defaults(as_of=None)

    compact_cmd = add_command(
        "compact",
        _compact,
        "drop superseded versions from a job's tables, and archive its old bars",
    )
    compact_cmd.add_argument(
        "--as-of",
        type=_moment,
        help="end of the lookback that stays live (default: the newest bar)",
    )

    query_cmd = add_command(
        "query", _query, "run a ready-made query and store or show its result", QUERIES
    )
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )

    for subparser in (
        run_cmd,
        backfill_cmd,
        stream_cmd,
        import_cmd,
        compact_cmd,
        query_cmd,
    ):
        subparser.add_argument(
            "--config",
            type=_config,
            default=RunConfig(),
            help="TOML file of changed settings",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, using the given Spark session or creating a new one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        args.action(spark or build_session(args.master), args)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(
            f"strikeline: missing input {exc.getMessageParameters()['path']}"
        ) from None
