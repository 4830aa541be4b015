"""Audit and import joined tables produced by this pipeline or by other teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import audit
from tickertone.session import run_concurrently
from tickertone.sources.files import join_path
from tickertone.sources.schemas import BOOLEAN, schema
from tickertone.sources.tables import open_table, store_parquet


def audit_table(
    spark: SparkSession, location: str, symbol: str | None = None
) -> DataFrame:
    """Count the violations of each data quality rule in a stored table with any schema.

    CSV values are read as strings so that malformed values cannot abort the audit. Only this pipeline's
    joined table, which is keyed by ``trade_date`` alone, encodes its news flag as a Spark boolean.
    """
    df = open_table(spark, location, schema(), symbol)
    if "trade_date" in df.columns and "publish_date" not in df.columns:
        df = open_table(spark, location, schema(existing_news=BOOLEAN), symbol)
    return audit.audit(df)


def import_exports(exports: DataFrame, output: str) -> DataFrame:
    """Write the rows that pass the audit as a typed table and return it. Invalid rows are quarantined."""
    audited = audit.with_broken_rules(exports)
    is_valid = F.col("broken_rules") == ""
    imported, _ = run_concurrently(
        exports.sparkSession,
        [
            lambda: store_parquet(
                audit.decode_exports(audited.filter(is_valid)),
                join_path(output, "imported_days"),
            ),
            lambda: store_parquet(
                audited.filter(~is_valid), join_path(output, "quarantine/exports")
            ),
        ],
    )
    return imported
