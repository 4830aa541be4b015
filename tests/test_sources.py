import datetime as dt
import json
import math
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import MapType

from tests.support import assert_same_rows, day
from tickertone.sources import news_pages, workspace
from tickertone.sources.csv_tables import store_csv, write_csv
from tickertone.sources.schemas import DOUBLE, LONG, PRICE_BARS, TEXT, TIMESTAMP, schema
from tickertone.sources.tables import (
    MissingColumnsError,
    read_table,
    create_local_dataframe,
    store_parquet,
)

# Synthetic strings that stress CSV quoting and escaping.
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        "null",
        "\\N",
        " ",
        " a ",
        "\t",
        "a,b",
        "#a",
        "\ufeffa",
        "a\x00b",
        "😀\u2028",
        "x" * 100_000,
    ],
    *[
        '"',
        '""',
        '"a"',
        '",',
        '" ',
        "\\",
        '\\"',
        "a\\",
        "\r",
        "\n",
        "\r\n",
        "a\r",
        "a\r\nb\rc\n",
    ],
]


def test_csv_round_trips_strings_and_overwrites_existing_output(spark, tmp_path):
    rows = [(text, 2**63 - 1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    df = create_local_dataframe(spark, rows, schema(first=TEXT, number=LONG, last=TEXT))
    write_csv(df, str(tmp_path))
    assert_same_rows(store_csv(df, str(tmp_path)), rows)
    assert_same_rows(read_table(spark, str(tmp_path), df.schema), rows)


def test_csv_round_trips_doubles_timestamps_and_maps(spark, tmp_path):
    timestamps = [
        dt.datetime(year, 1, 2, 3, 4, 5, 678901, dt.UTC) for year in (1890, 2024)
    ]
    rows = [
        (value, ts, {"neutral": 2})
        for value in (0.1 + 0.2, 5e-324, -math.inf, None)
        for ts in timestamps
    ]
    df = create_local_dataframe(
        spark, rows, schema(value=DOUBLE, instant=TIMESTAMP, counts=MapType(TEXT, LONG))
    )
    assert_same_rows(store_csv(df, str(tmp_path)), df, tolerance=0)


@pytest.mark.parametrize("write", [write_csv, store_parquet])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_price_csv_maps_columns_by_header_and_reads_symbol_from_partition_path(
    spark, tmp_path
):
    (tmp_path / "symbol=A").mkdir()
    csv_bytes = (
        b",Date,Open,High,Low,Close,Adj Close,Volume\r\n0,2024-01-02,5,3,4,2,1,6\r\n"
    )
    (tmp_path / "symbol=A" / "prices.csv").write_bytes(csv_bytes)
    assert_same_rows(
        read_table(spark, str(tmp_path), PRICE_BARS),
        [("A", day(2), 1.0, 2.0, 3.0, 4.0, 5.0, 6)],
    )


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("low,high\n1,2\n")
    (tmp_path / "b.csv").write_text("high,low\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_table(spark, str(tmp_path), schema(low=LONG, high=LONG)).collect()


@pytest.mark.parametrize("write", [write_csv, store_parquet])
def test_missing_column_error_includes_column_name(spark, tmp_path, write):
    write(
        create_local_dataframe(spark, [], PRICE_BARS).drop("close_price"), str(tmp_path)
    )
    with pytest.raises(MissingColumnsError, match="close_price"):
        read_table(spark, str(tmp_path), PRICE_BARS)


def test_read_pages_supports_saved_json_responses(spark, tmp_path):
    # Write one synthetic news API response and one truncated response.
    article = {
        "id": "7",
        "attributes": {
            "publishOn": "2024-01-02T09:00:00Z",
            "title": "Made-up headline",
        },
    }
    fetch_dir = tmp_path / "^abc.b+" / "12"
    fetch_dir.mkdir(parents=True)
    (fetch_dir / "1.json").write_text(json.dumps({"data": [article]}, indent=2))
    (fetch_dir / "3.json").write_text('{"data": [')
    pages_df = news_pages.read_pages(spark, str(tmp_path))
    articles_df = news_pages.filter_accepted(news_pages.unpack_pages(pages_df))
    assert_same_rows(
        articles_df.select("symbol", "article_id", "title"),
        [("^ABC.B+", 7, "Made-up headline")],
    )
    refetch_df = news_pages.pages_to_refetch(pages_df).select(
        "fetch_id", "page_number", "reason"
    )
    assert_same_rows(refetch_df, [(12, 2, "never_fetched"), (12, 3, "bad_payload")])


def session_stub(master, **settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    session = session_stub("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.shared_folder(session) == "hdfs:///shared"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session_stub("yarn"))
