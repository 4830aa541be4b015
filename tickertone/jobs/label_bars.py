"""Stage 1: compute barrier labels and indicators from raw daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators.labels import STANDARD_BARRIERS, Barriers, labelled_features
from tickertone.sources.csv_tables import store_csv
from tickertone.sources.files import join_path
from tickertone.sources.schemas import PRICE_BARS
from tickertone.sources.tables import read_table

TABLE = "labelled_bars"


def run(
    spark: SparkSession,
    bars_location: str,
    output: str,
    rule: Barriers = STANDARD_BARRIERS,
    symbol: str | None = None,
) -> DataFrame:
    """Write every complete bar with its label and indicators, and return the stored table."""
    bars = read_table(spark, bars_location, PRICE_BARS, symbol)
    return store_csv(labelled_features(bars, rule), join_path(output, TABLE))
