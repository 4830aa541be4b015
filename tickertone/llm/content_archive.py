"""A content-addressed archive of WARC records.

Each distinct payload is stored once, keyed by its SHA-256 digest (its *address*). The raw header bytes of each
record are stored separately with that address. A join restores the original records byte for byte and verifies
each payload against its address and the SHA-1 digest computed at ingestion.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.llm import staging, warc_records
from tickertone.llm.warc_records import header_field, sha1
from tickertone.operators.joins import join_skewed
from tickertone.sources import files
from tickertone.sources.tables import create_local_dataframe

_TABLES = {
    "payloads": "address binary, payload binary",
    "headers": "entry long, source string, position long, header binary, address binary, sha1 string, n_bytes long",
}


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


class ContentArchive:
    """The ``payloads`` and ``headers`` Parquet tables under a location. Deliveries are appended one at a time."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark, self._location = spark, location

    def add(self, records: DataFrame, delivery: str) -> None:
        """Append records as a ``delivery`` partition, storing only new payloads. ``records`` is scanned twice.

        Payloads are deduplicated before the shuffle, so a heavily duplicated payload does not cause skew.
        Null payloads are treated as empty, and duplicate records are all kept. Payloads are written before the
        headers that reference them, so an interrupted call is safe to retry and repeating a completed one is a no-op.
        """
        if not delivery:
            raise ValueError(
                "a delivery needs a name, or a retry would store its records twice"
            )
        payload = F.col("payload")
        hashed = records.select(
            "source",
            "position",
            "header",
            F.coalesce(payload, F.lit(b"")).alias("payload"),
        )
        hashed = hashed.withColumn("address", _content_address(payload))
        payloads = hashed.select("address", payload).dropDuplicates(["address"])
        self._write(
            "payloads",
            delivery,
            payloads.join(self._read("payloads").hint("merge"), "address", "left_anti"),
        )
        metadata_cols = {
            "sha1": sha1(payload),
            "n_bytes": F.length(payload).cast("long"),
        }
        entries = hashed.withColumns(metadata_cols).withColumn(
            "entry", F.monotonically_increasing_id()
        )
        self._write("headers", delivery, entries.drop("payload"))

    def records(self) -> DataFrame:
        """Return all records in their original form. Reading a missing or corrupt payload raises an error."""
        return self._with_payloads(self._read("headers"))

    def deduplicated(self, min_payload_bytes: int = 0) -> DataFrame:
        """Return all records, replacing all but the first response for each payload with revisit records.

        Responses are ordered by source and position (null positions last), with ties broken by delivery and entry.
        Records of other types, and those with payloads smaller than ``min_payload_bytes``, are left unchanged.
        """
        is_eligible = header_field("WARC-Type").eqNullSafe("response") & (
            F.col("n_bytes") >= min_payload_bytes
        )
        sort_key = F.struct(
            "source",
            F.isnull("position").alias("unplaced"),
            "position",
            "delivery",
            "entry",
        )
        headers = self._read("headers").withColumns(
            {"may_repeat": is_eligible, "order": sort_key}
        )
        first = F.col("first")
        earliest = F.min(
            F.struct("order", warc_records.capture_reference().alias("reference"))
        ).alias("first")
        first_captures = (
            headers.filter("may_repeat")
            .groupBy("address")
            .agg(earliest, F.count("*").alias("holders"))
        )
        is_revisit = (
            F.col("may_repeat") & first.isNotNull() & (F.col("order") > first.order)
        )
        flagged = join_skewed(
            headers, first_captures.filter("holders > 1"), ["address"], "left"
        )
        flagged = staging.keep(
            flagged.withColumn("first", F.when(is_revisit, first)).drop("order"),
            "revisits",
        )
        header = warc_records.revisit_header(first.reference, F.col("sha1")).alias(
            "header"
        )
        revisits = flagged.filter(first.isNotNull()).select(
            "source", "position", header, F.lit(b"").alias("payload")
        )
        return self._with_payloads(flagged.filter(first.isNull())).union(revisits)

    def _with_payloads(self, headers: DataFrame) -> DataFrame:
        """Join headers to their payloads and verify the checksums.

        Both join inputs come directly from a shuffle, so AQE can split header partitions skewed by a common payload.
        """
        payload = F.col("payload")
        address = F.col("address")
        verified_sha1 = F.when(
            _content_address(payload) == address, sha1(payload)
        ).alias("verified_sha1")
        payloads = self._read("payloads").select(address, payload, verified_sha1)
        error = F.raise_error(
            F.concat(F.lit("Missing or damaged payload "), F.lower(F.hex(address)))
        )
        verified = (
            F.when(F.col("verified_sha1") == F.col("sha1"), payload)
            .otherwise(error)
            .alias("payload")
        )
        return headers.join(payloads.hint("merge"), "address", "left").select(
            "source", "position", "header", verified
        )

    def _is_finished(self, folder: str) -> bool:
        return "_SUCCESS" in files.list_names(self._spark, folder)

    def _read(self, table: str) -> DataFrame:
        location = files.join_path(self._location, table)
        schema = StructType.fromDDL(f"{_TABLES[table]}, delivery string")
        folders = (
            files.join_path(location, name)
            for name in files.list_names(self._spark, location)
        )
        if committed := list(filter(self._is_finished, folders)):
            return (
                self._spark.read.schema(schema)
                .option("basePath", location)
                .parquet(*committed)
            )
        return create_local_dataframe(self._spark, [], schema)

    def _write(self, table: str, delivery: str, df: DataFrame) -> None:
        folder = files.join_path(
            self._location, table, f"delivery={quote(delivery, safe='')}"
        )
        if not self._is_finished(folder):
            files.require_replaceable(self._spark, folder, ".parquet")
            with staging.writing(self._spark):
                df.write.parquet(folder, mode="overwrite", compression="zstd")
