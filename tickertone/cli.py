"""Command-line interface: ``python -m tickertone <command> --help``.

Each command is a function whose parameters after the Spark session map to CLI options. The
``forest`` parameter expands to all the hyperparameter options of the random forest signal model.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import (
    all_stages,
    backtest_model,
    collect_news,
    join_sentiment,
    label_bars,
    model_switch,
    modelling,
    news_store,
    price_store,
    score_news,
    team_exports,
)
from tickertone.jobs.daily_update import DailyPipeline
from tickertone.models.forest import DEFAULT_FOREST, ForestSettings
from tickertone.operators import audit, sentiment
from tickertone.operators.labels import STANDARD_BARRIERS, Barriers
from tickertone.operators.signals import TRADING_THRESHOLD
from tickertone.plans.catalog import named_queries
from tickertone.session import build_session
from tickertone.sources import news_pages, schemas
from tickertone.sources.stock_files import read_joined_days
from tickertone.sources.tables import read_stream, read_table
from tickertone.streaming import news as news_streams
from tickertone.streaming import prices, strategies

# An option without a default is required.
_OPTIONS = {
    "articles": {"help": "table of news articles"},
    "bars": {"help": "table of daily bars"},
    "batch": {
        "help": "name of this delivery; a name that was applied before is skipped"
    },
    "chunks": {
        "type": int,
        "default": model_switch.CHUNKS,
        "help": "parts in which a history is rescored",
    },
    "class_balance": {
        "type": float,
        "default": DEFAULT_FOREST.class_balance,
        "help": "0 to 1: weight of rare classes",
    },
    "data": {"help": "folder with one <table>.parquet per landed table"},
    "deviations": {
        "type": float,
        "default": STANDARD_BARRIERS.deviations,
        "help": "barrier width in volatilities",
    },
    "every": {
        "default": None,
        "help": 'keep running at an interval like "1 minute" instead of catching up once',
    },
    "exports": {"help": "other teams' joined table"},
    "files_per_batch": {
        "type": int,
        "default": None,
        "help": "most landed files to take at once",
    },
    "horizon": {
        "type": int,
        "default": STANDARD_BARRIERS.horizon,
        "help": "a label's time limit in rows",
    },
    "intraday": {"help": "table of five-minute bars"},
    "joined": {"help": "the joined table of stage 4"},
    "labels": {"help": "table of human headline labels"},
    "lines": {"help": "table of downloaded CSV lines"},
    "lower": {
        "type": float,
        "default": -TRADING_THRESHOLD,
        "help": "sell below this sentiment score",
    },
    "lower_barrier": {
        "type": float,
        "default": None,
        "help": "a constant, negative return as the lower barrier",
    },
    "max_depth": {
        "type": int,
        "default": DEFAULT_FOREST.max_depth,
        "help": "depth limit of the trees",
    },
    "min_leaf_rows": {
        "type": int,
        "default": DEFAULT_FOREST.min_leaf_rows,
        "help": "fewest training rows in a leaf",
    },
    "model": {"help": "location of the model"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
    "news": {"help": "table of articles with probabilities or logits"},
    "output": {"help": "folder that the job keeps its tables in"},
    "pages": {"help": "landed news pages"},
    "revisions": {"help": "table of corrected and new bars"},
    "save_to": {
        "default": None,
        "help": "a new folder for the result as Parquet; without it some rows are shown",
    },
    "seed": {"type": int, "default": DEFAULT_FOREST.seed, "help": "seed of the forest"},
    "signals": {"help": "table of model signals"},
    "since": {
        "type": int,
        "default": news_pages.SINCE,
        "help": "first epoch second of news to keep",
    },
    "span": {
        "type": int,
        "default": STANDARD_BARRIERS.span,
        "help": "span of the volatility in rows",
    },
    "store": {"help": "folder of the stored articles and daily sentiment"},
    "symbol": {
        "default": None,
        "help": "the stock of a file without a symbol column, or the only one to read",
    },
    "table": {"help": "the joined table to check"},
    "trees": {
        "type": int,
        "default": DEFAULT_FOREST.trees,
        "help": "trees in the forest",
    },
    "until": {
        "type": int,
        "default": news_pages.UNTIL,
        "help": "last epoch second of news to keep",
    },
    "upper": {
        "type": float,
        "default": TRADING_THRESHOLD,
        "help": "buy above this sentiment score",
    },
    "upper_barrier": {
        "type": float,
        "default": None,
        "help": "a constant return as the upper barrier",
    },
}
_FOREST_OPTIONS = ("trees", "seed", "max_depth", "min_leaf_rows", "class_balance")
_COMMANDS: dict[str, Callable[..., None]] = {}


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[function.__name__.strip("_").replace("_", "-")] = function
    return function


def _save_or_show(df: DataFrame, save_to: str | None) -> None:
    if save_to:
        df.write.parquet(save_to)
    else:
        df.show()


@_command
def _label_bars(
    spark, bars, output, horizon, deviations, span, upper_barrier, lower_barrier, symbol
):
    """Stage 1: label daily bars and add their indicators."""
    label_bars.run(
        spark,
        bars,
        output,
        Barriers(horizon, deviations, span, upper_barrier, lower_barrier),
        symbol,
    )


@_command
def _collect_news(spark, pages, output, since, until):
    """Stage 2: flatten landed news pages."""
    collect_news.run(spark, pages, output, since, until)


@_command
def _score_news(spark, articles, model, output, symbol):
    """Stage 3: score headlines with word weights, a saved classifier or an ONNX model."""
    score_news.run(spark, articles, model, output, symbol)


@_command
def _join_sentiment(spark, bars, news, output, symbol):
    """Stage 4: join daily sentiment to labelled bars."""
    join_sentiment.run(spark, bars, news, output, symbol)


@_command
def _join_stock_files(spark, bars, news, output, symbol):
    """Run stage 4 and write one joined file per symbol in the single-stock layout."""
    join_sentiment.join_stock_files(spark, bars, news, output, symbol)


@_command
def _backtest_model(spark, joined, output, lower, upper, symbol, forest):
    """Stage 5: train and backtest the random forest signal model."""
    backtest_model.run(spark, joined, output, lower, upper, forest, symbol)


@_command
def _run_all(spark, bars, pages, model, output, since, until, lower, upper, forest):
    """Run all five stages, resuming if a previous run was interrupted."""
    all_stages.run(
        spark, bars, pages, model, output, since, until, lower, upper, forest
    ).show()


@_command
def _audit(spark, table, symbol):
    """Validate a joined table. Exit with status 1 if any audit rule fails."""
    report_df = team_exports.audit_table(spark, table, symbol).cache()
    report_df.show(truncate=False)
    audit.require_passed(report_df)


@_command
def _ingest_bars(spark, lines, output):
    """Ingest daily bars from downloaded CSV lines."""
    price_store.ingest_lines(read_table(spark, lines, schemas.BAR_LINES), output)


@_command
def _merge_revisions(spark, bars, revisions, output):
    """Upsert corrected and new bars into the stored price history."""
    bars_df = read_table(spark, bars, schemas.PRICE_BARS)
    price_store.merge_revisions(
        bars_df, read_table(spark, revisions, schemas.BAR_REVISIONS), output
    )


@_command
def _refresh_labels(spark, bars, revisions, output):
    """Update the stored labels and indicators after revisions."""
    bars_df = read_table(spark, bars, schemas.PRICE_BARS)
    price_store.refresh_labels(
        bars_df, read_table(spark, revisions, schemas.BAR_REVISIONS), output
    )


@_command
def _append_news(spark, pages, batch, output, since, until, articles=None):
    """Append a named batch of collected articles to a table, optionally seeded with existing articles."""
    existing_df = (
        read_table(spark, articles, schemas.NEWS_ARTICLES) if articles else None
    )
    news_store.append_batches(
        existing_df, news_pages.read_pages(spark, pages), batch, output, since, until
    )


@_command
def _merge_pages(spark, articles, pages, output, since, until):
    """Upsert articles from news pages into the article store."""
    existing_df = read_table(spark, articles, schemas.NEWS_ARTICLES)
    news_store.merge_pages(
        existing_df, news_pages.read_pages(spark, pages), output, since, until
    )


@_command
def _refresh_sentiment(spark, news, batch, output):
    """Incrementally update the stored daily sentiment with a batch of articles."""
    news_store.add_to_daily_sentiment(
        join_sentiment.read_scored_articles(spark, news), batch, output
    )


@_command
def _start_daily(spark, bars, articles, model, output, lower, upper, forest):
    """Initialize the daily pipeline: store historical bars and scored articles, and fit the random forest."""
    history_dfs = read_table(spark, bars, schemas.PRICE_BARS), read_table(
        spark, articles, schemas.NEWS_ARTICLES
    )
    DailyPipeline(spark, output, lower, upper).start_from(
        *history_dfs, score_news.load_text_model(spark, model), forest
    )


@_command
def _daily_update(spark, revisions, pages, model, output, since, until, lower, upper):
    """Merge incoming bars and news pages, and refresh features, sentiment and signals."""
    update_dfs = read_table(
        spark, revisions, schemas.BAR_REVISIONS
    ), news_pages.read_pages(spark, pages)
    DailyPipeline(spark, output, lower, upper).apply(
        *update_dfs, score_news.load_text_model(spark, model), since, until
    )


@_command
def _store_scored_news(spark, news, store, chunks):
    """Store scored articles and their daily sentiment so they can be rescored with another text model."""
    model_switch.store_scored_news(
        join_sentiment.read_scored_articles(spark, news), store, chunks
    )


@_command
def _switch_text_model(spark, store, model, save_to):
    """Rescore stored articles with another text model and report the changes, resuming any interrupted run."""
    _save_or_show(model_switch.ModelSwitch(spark, store, model).run(), save_to)


@_command
def _import_exports(spark, exports, output):
    """Load other teams' joined tables, quarantining the rows that fail the audit."""
    team_exports.import_exports(
        read_table(spark, exports, schemas.TEAM_EXPORTS), output
    )


@_command
def _train_signals(spark, joined, model, symbol, forest):
    """Train the random forest signal model on a joined table and save it."""
    modelling.train_signal_model(read_joined_days(spark, joined, symbol), model, forest)


@_command
def _score_latest(spark, bars, news, model, output, lower, upper):
    """Predict a signal for each symbol's latest bar using a saved random forest."""
    daily_df = sentiment.daily_sentiment(
        join_sentiment.read_scored_articles(spark, news)
    )
    modelling.score_latest_bars(
        read_table(spark, bars, schemas.PRICE_BARS),
        daily_df,
        model,
        output,
        lower,
        upper,
    )


@_command
def _train_headlines(spark, labels, output):
    """Train a headline classifier on human labels and save it."""
    if (
        modelling.train_headline_model(
            read_table(spark, labels, schemas.HEADLINE_LABELS), output
        )
        is None
    ):
        raise ValueError(f"{labels} has no usable training rows")


@_command
def _stream_scored_articles(spark, pages, model, output, every, files_per_batch):
    """Score articles from a stream of news pages."""
    stream_df = read_stream(spark, pages, schemas.NEWS_PAGES, files_per_batch)
    news_streams.scored_articles(
        stream_df, score_news.load_text_model(spark, model), output, every
    ).wait()


@_command
def _stream_daily_sentiment(spark, articles, output, every, files_per_batch):
    """Update daily sentiment from a stream of articles."""
    stream_df = read_stream(spark, articles, schemas.NEWS_ARTICLES, files_per_batch)
    news_streams.daily_sentiment(stream_df, output, every).wait()


@_command
def _stream_article_versions(spark, articles, output, every, files_per_batch):
    """Maintain one record per article, tracking its edits and comment growth."""
    stream_df = read_stream(spark, articles, schemas.NEWS_ARTICLES, files_per_batch)
    news_streams.article_versions(stream_df, output, every).wait()


@_command
def _stream_alerts(spark, articles, output, every, files_per_batch):
    """Update buy and sell alerts over a six-hour sliding window of news."""
    stream_df = read_stream(spark, articles, schemas.NEWS_ARTICLES, files_per_batch)
    news_streams.sentiment_alerts(stream_df, output, every).wait()


@_command
def _stream_bursts(spark, articles, output, every, files_per_batch):
    """Detect bursts of news coverage per symbol from a stream of articles."""
    stream_df = read_stream(spark, articles, schemas.NEWS_ARTICLES, files_per_batch)
    news_streams.news_bursts(stream_df, output, every).wait()


@_command
def _stream_indicators(spark, bars, revisions, output, every, files_per_batch):
    """Apply a stream of bar revisions and update each symbol's latest indicators."""
    stream_df = read_stream(spark, revisions, schemas.BAR_REVISIONS, files_per_batch)
    prices.latest_indicators(
        read_table(spark, bars, schemas.PRICE_BARS), stream_df, output, every
    ).wait()


@_command
def _stream_session_bars(spark, intraday, output, every, files_per_batch):
    """Aggregate a stream of five-minute bars into daily bars."""
    prices.session_bars(
        read_stream(spark, intraday, schemas.INTRADAY_BARS, files_per_batch),
        output,
        every,
    ).wait()


@_command
def _stream_adjusted_signals(spark, signals, articles, output, every, files_per_batch):
    """Override streaming signals using sentiment from streaming news."""
    signals_df = read_stream(spark, signals, schemas.MODEL_SIGNALS, files_per_batch)
    articles_df = read_stream(spark, articles, schemas.NEWS_ARTICLES, files_per_batch)
    strategies.adjusted_signals(signals_df, articles_df, output, every).wait()


@_command
def _stream_equity(spark, signals, bars, output, every, files_per_batch):
    """Update each strategy's position, equity and drawdown from a stream of signals."""
    stream_df = read_stream(spark, signals, schemas.MODEL_SIGNALS, files_per_batch)
    strategies.strategy_equity(
        stream_df, read_table(spark, bars, schemas.PRICE_BARS), output, every
    ).wait()


@_command
def _query(spark, name, data, save_to):
    """Run a named query against a data directory."""
    _save_or_show(named_queries()[name](spark, data), save_to)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="tickertone", description="Price and news-sentiment jobs on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", dest="command", metavar="COMMAND", required=True
    )
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            for option in (
                _FOREST_OPTIONS if parameter.name == "forest" else [parameter.name]
            ):
                required = (
                    "default" not in _OPTIONS[option]
                    and parameter.default is parameter.empty
                )
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    required=required,
                    **_OPTIONS[option],
                )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit status: 1 for a failed audit, 2 for invalid arguments."""
    options = dict(vars(args))
    if options.keys() >= set(_FOREST_OPTIONS):
        options["forest"] = ForestSettings(
            **{name: options.pop(name) for name in _FOREST_OPTIONS}
        )
    try:
        _COMMANDS[options.pop("command")](spark, **options)
    except (audit.AuditError, AnalysisException, OSError, ValueError) as error:
        print(f"tickertone: {error}", file=sys.stderr)
        return 1 if isinstance(error, audit.AuditError) else 2
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in named_queries().items():
            print(f"{name:32} {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickertone").setLevel(logging.INFO)
    with build_session() as spark:
        return run(spark, args)
