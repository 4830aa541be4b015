"""Daily incremental update: merge incoming bars and news pages, then refresh features, sentiment and signals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.sentiment import CLASSES
from tickertone.jobs.news_store import (
    ARTICLE_KEY_COLUMNS,
    PAGE_VERSION_COLUMNS,
    SCORED_VERSIONS,
    DailyTotals,
    page_quarantine,
    with_null_page_columns,
)
from tickertone.jobs.price_store import PriceHistory
from tickertone.models.features import PRICE_FEATURES
from tickertone.models.forest import DEFAULT_FOREST, ForestSettings, SignalModel
from tickertone.models.text_models import TextModel, score_headlines
from tickertone.operators import alignment, labels, signals
from tickertone.operators.signals import TRADING_THRESHOLD
from tickertone.operators.versions import with_previous
from tickertone.session import run_concurrently
from tickertone.sources import files, news_pages
from tickertone.sources.keyed_table import INITIAL_BATCH, KeyedTable
from tickertone.sources.schemas import (
    BAR_KEY,
    BOOLEAN,
    DOUBLE,
    INT,
    LABELLED_BARS,
    LONG,
    PRICE_BARS,
    schema,
)
from tickertone.sources.workspace import cached, materialize

DAILY_SIGNALS = schema(
    LABELLED_BARS,
    existing_news=BOOLEAN,
    total_comments=LONG,
    article_count=LONG,
    sentiment_score=DOUBLE,
    predicted_signal=INT,
    adjusted_signal=INT,
)

_SCORES = [*CLASSES, "sentiment_label"]


class DailyPipeline:
    """Maintains bars, scored articles, daily totals, a random forest model and signals under ``output``.

    Every step is an idempotent merge, so a repeated or resumed run produces the same rows. A run reads
    only those stored articles that are previous versions of incoming ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lower: float = -TRADING_THRESHOLD,
        upper: float = TRADING_THRESHOLD,
    ):
        self._spark = spark
        self._output = output
        self._thresholds = (lower, upper)
        self._forest_pointer = files.join_path(output, "forests", "_current")
        self.history = PriceHistory(spark, output)
        self.articles = KeyedTable(
            spark,
            files.join_path(output, "scored_versions"),
            SCORED_VERSIONS,
            ARTICLE_KEY_COLUMNS,
        )
        self.totals = DailyTotals(
            self.articles, files.join_path(output, "scored_totals")
        )
        self.signals = KeyedTable(
            spark, files.join_path(output, "daily_signals"), DAILY_SIGNALS, BAR_KEY
        )

    def start_from(
        self,
        bars: DataFrame,
        articles: DataFrame,
        text_model: TextModel,
        settings: ForestSettings = DEFAULT_FOREST,
    ) -> None:
        """Load the initial history, fit the forest on its joined days and write signals. No-op if already done."""
        if self.signals.has_batch(INITIAL_BATCH):
            return

        def store_articles() -> None:
            latest = self.articles.newer_than_stored(
                with_null_page_columns(articles), PAGE_VERSION_COLUMNS
            )
            self.articles.upsert(score_headlines(latest, text_model), INITIAL_BATCH)
            self.totals.catch_up()

        run_concurrently(
            self._spark, [lambda: self.history.start_from(bars), store_articles]
        )
        features = materialize(
            self._features(self.history.bars.read(), self.totals.daily_sentiment()),
            "features",
        )
        if not files.read_text(self._spark, self._forest_pointer):
            self._save_forest(features.filter("is_joined"), settings)
        self.signals.upsert(self._with_signals(features), INITIAL_BATCH)

    def apply(
        self,
        revisions: DataFrame,
        pages: DataFrame,
        text_model: TextModel,
        since: int = news_pages.SINCE,
        until: int = news_pages.UNTIL,
    ) -> DataFrame:
        """Merge incoming data, recompute the affected symbols with the saved forest, and return all stored signals.

        Invalid pages, articles without an id and revisions without a date are quarantined.
        """
        if not self.signals.has_batch(INITIAL_BATCH):
            raise FileNotFoundError(f"{self._output} holds no started daily cycle")
        with cached(
            news_pages.flag_missing_ids(news_pages.unpack_pages(pages))
        ) as parsed:
            page_quarantine(self._spark, self._output).insert_absent(
                news_pages.filter_rejected(parsed)
            )
            incoming = news_pages.published_between(parsed, since, until)
            bar_symbols, news_symbols = run_concurrently(
                self._spark,
                [
                    lambda: self.history.merge(revisions),
                    lambda: self._merge_articles(incoming, text_model),
                ],
            )
            # Include the incoming articles' symbols because a resumed run may have already merged their changes.
            symbols = materialize(
                bar_symbols.union(news_symbols)
                .union(incoming.select("symbol"))
                .distinct(),
                "symbols",
            )
        features = self._features(
            self.history.bars.read(within=symbols), self.totals.daily_sentiment(symbols)
        )
        self.signals.replace_groups(
            symbols, self._with_signals(materialize(features, "features"))
        )
        return self.signals.read()

    def _merge_articles(self, incoming: DataFrame, text_model: TextModel) -> DataFrame:
        """Upsert newer article versions and return their symbols. Only new and edited headlines are scored."""
        updates = self.articles.newer_than_stored(incoming, PAGE_VERSION_COLUMNS)
        stored = self.articles.read(within=incoming.select(ARTICLE_KEY_COLUMNS))
        is_same_title = F.col("title").eqNullSafe(F.col("previous.title"))
        with cached(
            with_previous(updates, stored, ARTICLE_KEY_COLUMNS, ["title", *_SCORES])
        ) as joined:
            already_scored = joined.filter(is_same_title).select(
                *updates.columns, *[f"previous.{name}" for name in _SCORES]
            )
            newly_scored = score_headlines(
                joined.filter(~is_same_title).drop("previous"), text_model
            )
            self.articles.upsert(already_scored.unionByName(newly_scored))
        return self.totals.catch_up()

    @staticmethod
    def _features(bars: DataFrame, news_days: DataFrame) -> DataFrame:
        """Join complete bars, labelled where possible, to daily sentiment. ``is_joined`` flags stage 4's rows."""
        complete_bars = labels.with_label_and_indicators(
            bars.select(PRICE_BARS.names)
        ).dropna(subset=list(PRICE_FEATURES))
        is_labelled = F.col("barrier_label").isNotNull()
        aligned = alignment.align_days(complete_bars, news_days, bounding=is_labelled)
        return (
            aligned.filter("has_bar")
            .fillna(0, ["total_comments", "article_count", "sentiment_score"])
            .select(
                *DAILY_SIGNALS.names[:-2],
                (is_labelled & alignment.in_overlap()).alias("is_joined"),
            )
        )

    def _save_forest(self, train_set: DataFrame, settings: ForestSettings) -> None:
        """Fit and save a new forest version with each symbol's last training date, updating the pointer file last."""
        model_id = uuid.uuid4().hex
        location = files.join_path(self._output, "forests", model_id)
        SignalModel.fit(train_set, settings).save(self._spark, location)
        training_cutoffs = train_set.groupBy("symbol").agg(
            F.max("trade_date").alias("trained_until")
        )
        training_cutoffs.write.parquet(files.join_path(location, "trained_until"))
        files.write_text(self._spark, self._forest_pointer, model_id)

    def _with_signals(self, features: DataFrame) -> DataFrame:
        """Add the saved forest's signal and its sentiment override to rows after the training cutoff.

        Inference runs only on those rows, so ``features`` is scanned twice.
        """
        location = files.join_path(
            self._output, "forests", files.read_text(self._spark, self._forest_pointer)
        )
        training_cutoffs = self._spark.read.parquet(
            files.join_path(location, "trained_until")
        )
        joined = features.join(training_cutoffs, "symbol", "left")
        is_unseen = ~(F.col("trade_date") <= F.col("trained_until")).eqNullSafe(True)
        predictions = SignalModel.load(self._spark, location).predict(
            joined.filter(is_unseen)
        )
        adjusted = signals.with_override(predictions, *self._thresholds)
        return adjusted.unionByName(
            joined.filter(~is_unseen), allowMissingColumns=True
        ).select(DAILY_SIGNALS.names)
