"""Test parsing of news pages with wrong JSON types or injected closing delimiters.

All payloads are synthetic and deliberately malformed.
"""

import json

import pyarrow.parquet as pq

from tests.awkward_tables import FETCHED_AT, arrow_table
from tests.support import assert_same_rows, create_landed_df
from tickertone.models.text_models import WordWeightModel
from tickertone.sources import news_pages
from tickertone.sources.schemas import NEWS_PAGES
from tickertone.sources.tables import read_stream
from tickertone.streaming import news


def make_article(article_id, title):
    return {
        "id": str(article_id),
        "attributes": {"publishOn": "2024-01-02T09:00:00Z", "title": title},
    }


def payload(*elements):
    return json.dumps({"data": elements})


EDGE_CASE_TITLES = [{"a": "profit"}, ["loss"], '{"a":"profit"}', "[Video] loss"]
MALFORMED_JSON_SUFFIXES = [
    '],"closed":true} junk',
    ',{"closed":true}] junk',
    "]",
    '],"x":[1',
]
PAYLOADS = [
    payload(
        *[
            make_article(article_id, title)
            for article_id, title in enumerate(EDGE_CASE_TITLES, start=1)
        ]
    ),
    payload(json.dumps(make_article(5, "profit")), make_article(6, "profit"), None, 7),
    payload(json.dumps(make_article(8, "profit"))).replace('\\"', "\\u0022"),
    *(
        payload(make_article(9, "profit")) + suffix
        for suffix in MALFORMED_JSON_SUFFIXES
    ),
]
PAGES = [
    (page, 1, "a", page, FETCHED_AT, 200, body)
    for page, body in enumerate(PAYLOADS, start=1)
]
TITLES = [
    (1, None),
    (2, None),
    (3, '{"a":"profit"}'),
    (4, "[Video] loss"),
    (6, "profit"),
]
REJECTED = [
    *[
        (page, index, "unreadable_publish_time")
        for page, index in ((2, 0), (2, 2), (2, 3), (3, 0))
    ],
    *[(page, -1, "bad_payload") for page in (4, 5, 6, 7)],
]


def test_articles_must_be_json_objects_and_titles_must_be_strings(spark):
    pages_df = create_landed_df(spark, "news_pages", PAGES)
    unpacked_df = news_pages.unpack_pages(pages_df)
    assert_same_rows(
        news_pages.filter_accepted(unpacked_df).select("article_id", "title"), TITLES
    )
    assert_same_rows(
        news_pages.filter_rejected(unpacked_df).select(
            "page_id", "item_index", "reason"
        ),
        REJECTED,
    )
    assert_same_rows(
        news_pages.pages_to_refetch(pages_df).select("page_number"),
        [(4,), (5,), (6,), (7,)],
    )
    assert_same_rows(
        news_pages.all_article_fields(pages_df).select("id").dropna(),
        [(str(n),) for n, _ in TITLES],
    )


def test_streaming_parsing_matches_batch(spark, tmp_path):
    pq.write_table(arrow_table("news_pages", PAGES), tmp_path / "pages.parquet")
    model = WordWeightModel(
        create_landed_df(spark, "word_weights", [("profit", 1.0, 0.0, 0.0)])
    )
    stream_df = read_stream(spark, str(tmp_path / "pages.parquet"), NEWS_PAGES)
    scored_df = news.scored_articles(
        stream_df, model, str(tmp_path / "output")
    ).final_rows()
    assert_same_rows(scored_df.select("article_id", "title"), TITLES)
    assert_same_rows(
        scored_df.filter("sentiment_label IS NULL").select("article_id"), [(1,), (2,)]
    )
