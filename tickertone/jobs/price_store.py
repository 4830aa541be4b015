"""Incremental updates of the stored price history and the labels derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.bars import clean_bars, with_finite_prices
from tickertone.operators.labels import labelled_features
from tickertone.operators.versions import with_previous
from tickertone.session import run_concurrently
from tickertone.sources import bar_lines
from tickertone.sources.files import join_path
from tickertone.sources.keyed_table import INITIAL_BATCH, KeyedTable
from tickertone.sources.schemas import (
    BAR_KEY,
    BAR_LINES,
    BAR_REVISIONS,
    BAR_VALUES,
    LABELLED_BARS,
    LONG,
    PRICE_BARS,
    TEXT,
    TIMESTAMP,
    schema,
)

REVISION_VERSION_COLUMNS = ["fetched_at", "revision_id"]


def ingest_lines(lines: DataFrame, output: str) -> DataFrame:
    """Upsert downloaded CSV lines into ``downloaded_bars`` and return the status of each line.

    The latest line for each bar is kept regardless of load order. Invalid lines are quarantined only once.
    """
    spark = lines.sparkSession
    parsed = bar_lines.parse_lines(lines)
    reason = F.col("reason")
    bars = KeyedTable(
        spark,
        join_path(output, "downloaded_bars"),
        schema(PRICE_BARS, fetched_at=TIMESTAMP, line_id=LONG),
        BAR_KEY,
    )
    quarantine = KeyedTable(
        spark,
        join_path(output, "quarantine/bar_lines"),
        schema(BAR_LINES, reason=TEXT),
        ["line_id"],
    )
    run_concurrently(
        spark,
        [
            lambda: bars.upsert_newer(
                parsed.filter(reason.isNull()), bar_lines.LINE_VERSION
            ),
            lambda: quarantine.insert_absent(parsed.filter(reason.isNotNull())),
        ],
    )
    return bar_lines.classify_lines(parsed, bars.read())


class PriceHistory:
    """The current daily bars for all symbols, each with its source revision."""

    def __init__(self, spark: SparkSession, output: str):
        self.bars = KeyedTable(
            spark, join_path(output, "price_history"), BAR_REVISIONS, BAR_KEY
        )
        self.quarantine = KeyedTable(
            spark,
            join_path(output, "quarantine/bar_revisions"),
            schema(BAR_REVISIONS, reason=TEXT),
            ["revision_id"],
        )

    def start_from(self, bars: DataFrame) -> None:
        """Seed the history with landed bars, unless the initial load has already run."""
        null_version = {
            name: F.lit(None).cast(BAR_REVISIONS[name].dataType)
            for name in REVISION_VERSION_COLUMNS
        }
        self.bars.insert_absent(
            clean_bars(bars).withColumns(null_version), INITIAL_BATCH
        )

    def merge(self, revisions: DataFrame) -> DataFrame:
        """Upsert the latest revision of each bar and return the revised symbols. Undated revisions are quarantined."""
        has_date = F.col("trade_date").isNotNull()
        undated = (
            revisions.filter(~has_date)
            .dropDuplicates(["revision_id"])
            .withColumn("reason", F.lit("missing_date"))
        )
        run_concurrently(
            revisions.sparkSession,
            [
                lambda: self.bars.upsert_newer(
                    with_finite_prices(revisions.filter(has_date)),
                    REVISION_VERSION_COLUMNS,
                ),
                lambda: self.quarantine.insert_absent(undated),
            ],
        )
        return revisions.filter(has_date).select("symbol").distinct()


def merge_revisions(bars: DataFrame, revisions: DataFrame, output: str) -> DataFrame:
    """Merge revisions into the history seeded from ``bars`` and return it with each bar's ``change_kind``."""
    history = PriceHistory(bars.sparkSession, output)
    history.start_from(bars)
    previous_bars = history.bars.read()
    history.merge(revisions)
    previous = F.col("previous")
    change_kind = F.when(previous.isNull(), "inserted").when(
        previous != F.struct(*BAR_VALUES), "updated"
    )
    return with_previous(
        history.bars.read(), previous_bars, BAR_KEY, BAR_VALUES
    ).select(
        *PRICE_BARS.names,
        "revision_id",
        change_kind.otherwise("unchanged").alias("change_kind"),
    )


def refresh_labels(bars: DataFrame, revisions: DataFrame, output: str) -> DataFrame:
    """Merge revisions and update ``current_labels``; return that table with each row's ``previous_label``.

    A corrected close affects earlier labels and every later average, so revised symbols are
    recomputed in full. Only changed rows are written, and rows that became incomplete are deleted.
    """
    spark = bars.sparkSession
    history = PriceHistory(spark, output)
    labels = KeyedTable(
        spark, join_path(output, "current_labels"), LABELLED_BARS, BAR_KEY
    )
    history.start_from(bars)
    labels.upsert(labelled_features(history.bars.read()), INITIAL_BATCH)
    previous_labels = labels.read()
    revised_symbols = history.merge(revisions)
    labels.replace_groups(
        revised_symbols, labelled_features(history.bars.read(within=revised_symbols))
    )
    return with_previous(
        labels.read(), previous_labels, BAR_KEY, ["barrier_label"]
    ).select(
        *LABELLED_BARS.names, F.col("previous.barrier_label").alias("previous_label")
    )
