"""Generators for a small edge-case dataset. All symbols, prices, headlines and malformed payloads are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections.abc import Iterable, Sequence
from math import inf, nan
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickertone.sources.bar_lines import HEADER
from tickertone.sources.schemas import LANDED_TABLES

NEW_YORK = ZoneInfo("America/New_York")
FIRST_DAY = dt.date(2024, 1, 2)
WEEKDAYS = [
    day
    for day in (FIRST_DAY + dt.timedelta(n) for n in range(330))
    if day.weekday() < 5
]
FETCHED_AT = dt.datetime(2024, 11, 13, 7, tzinfo=dt.UTC)

TITLES = [
    None,
    "",
    "null",
    "Profit BEATS estimates",
    '  loss widens, outlook "weak"\r\nafter call\\',
    "beats beats beats loss",
    "steady \N{KELVIN SIGN}elvin İ 決算 steady",
    "loss " * 3000,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024-03-04",
    "2024-03-04T10:00:00",
    "2024-02-30T10:00:00Z",
    " 2024-03-04T10:00:00Z",
    "03/04/2024",
]
EDGE_CASE_LOGITS = [
    None,
    [],
    [1.0, 2.0],
    [1.0, None, 0.0],
    [nan, 0.0, 0.0],
    [inf, 0.0, 0.0],
    [1.0] * 4,
    [2.0, 2.0, 2.0],
]


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named landed table's schema. Row values must be in column order."""
    schema = to_arrow_schema(LANDED_TABLES[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_data_dir(data_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every landed table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in LANDED_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


def random_walk(rng: random.Random, days: int, start: float = 50.0) -> list[float]:
    closes = [start]
    while len(closes) < days:
        closes.append(round(closes[-1] * (1 + rng.gauss(0, 0.02)), 4))
    return closes


def _closes(rng: random.Random) -> dict[str, list[float | None]]:
    def generate_closes(overrides: dict[int, float | None]) -> list[float | None]:
        return [
            overrides.get(index, close)
            for index, close in enumerate(random_walk(rng, len(WEEKDAYS)))
        ]

    return {
        "PLAIN": generate_closes({}),
        "plain": generate_closes({}),
        "GAPS": generate_closes(
            {0: None, 1: nan, 30: inf, 31: -inf, **dict.fromkeys(range(100, 112))}
        ),
        "ZEROS": generate_closes(
            {0: 0.0, 90: 0.0, 200: 0.0, 201: 0.0, 215: 0.0, 220: -3.0}
        ),
        "HALTED": generate_closes(dict.fromkeys(range(60, 200), 48.5)),
        "FLAT": [7.0] * 90,
        "DOUBLES": [2.0**n for n in range(20)],
        "ONE": [5.0],
        'Ü, "B"': random_walk(rng, 120),
        "NO_NEWS": random_walk(rng, 61),
    }


def _price_bars(rng: random.Random) -> list[tuple]:
    bars = []
    for symbol, closes in _closes(rng).items():
        for index, (day, close) in enumerate(zip(WEEKDAYS, closes, strict=False)):
            if symbol == "plain" and 150 < index < 160:
                continue
            prices = [
                (
                    rng.choice([None, nan, inf])
                    if rng.random() < 0.01
                    else rng.uniform(40, 60)
                )
                for _ in range(4)
            ]
            volume = rng.choice([None] + [rng.randrange(2**40)] * 60)
            bars.append((symbol, day, prices[0], close, *prices[1:], volume))
    return bars


def _bar_revisions(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    excluded_symbols = {"HALTED", "ONE"}
    sampled_bars = rng.sample(
        [bar for bar in bars if bar[0] not in excluded_symbols], 12
    )
    inserts = [
        (symbol, WEEKDAYS[-1] + dt.timedelta(n), *[50.0 + n] * 5, 10)
        for symbol in ("PLAIN", "NO_NEWS")
        for n in (1, 2, 3)
    ]
    updates = [
        (*bar[:3], rng.choice([None, nan, 51.0, 49.0]), *bar[4:])
        for bar in sampled_bars[:8] * 2
    ]
    rows = [
        *sampled_bars,
        *updates,
        *inserts,
        ("NEW", FIRST_DAY, *[None] * 6),
        ("PLAIN", None, *[1.0] * 5, 1),
    ]
    rng.shuffle(rows)
    return [
        (index, *row, FETCHED_AT + dt.timedelta(hours=rng.randrange(2)))
        for index, row in enumerate(rows)
    ]


def _bar_lines() -> list[tuple]:
    lines = [
        HEADER,
        HEADER + " ",
        None,
        "",
        ",,,,,,",
        *["2024-01-02,1,2.5,-3,4,5,6"] * 3,
        "2024-01-02,9,9,9,9,9,9",
        "2024-01-03,,NaN,,,,NaN",
        "2024-02-30,1,1,1,1,1,1",
        "2024-1-4,1,1,1,1,1,1",
        "2024-01-04,1,1,1,1,1,1\n",
        "2024-01-04,1.,1,1,1,1,1",
        "2024-01-04,1e3,1,1,1,1,1",
        "2024-01-04, 1,1,1,1,1,1",
        "2024-01-04,nan,1,1,1,1,1",
        "2024-01-04,١,1,1,1,1,1",
        "2024-01-04,1,1,1,1,1,-1",
        "2024-01-04,1,1,1,1,1," + "9" * 19,
        "2024-01-05,1,1,1,1,1," + "9" * 18,
        "2024-01-04,1,1,1,1,1,1,",
    ]
    return [
        (index, "LINES", FETCHED_AT - dt.timedelta(days=index // 8), line)
        for index, line in enumerate(lines)
    ]


def _intraday_bars(rng: random.Random) -> list[tuple]:
    bars = []
    for symbol in ("PLAIN", "GAPS"):
        start = dt.datetime(2024, 3, 11, 21, tzinfo=dt.UTC)
        for close in random_walk(rng, 60):
            prices = [
                rng.choice([None, nan, inf, 0.0]) if rng.random() < 0.1 else close
                for _ in range(4)
            ]
            bars.append((symbol, start, *prices, rng.choice([None, 5, 2**33])))
            start += dt.timedelta(seconds=rng.choice([300] * 8 + [61, 900, 1500]))
    return [*bars, ("ONE", FETCHED_AT, None, None, None, None, None)]


def _publish_time(rng: random.Random) -> str | None:
    if rng.random() < 0.04:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    if rng.random() < 0.15:
        timestamp = dt.datetime(2024, 3, 11, 20, tzinfo=dt.UTC) + dt.timedelta(
            minutes=5 * rng.randrange(120)
        )
    else:
        day = FIRST_DAY + dt.timedelta(rng.randrange(55, 345))
        local_time = dt.time.fromisoformat(
            rng.choice(["00:00", "15:00", "15:59:59", "16:00", "17:00:01", "23:30"])
        )
        timestamp = dt.datetime.combine(day, local_time, NEW_YORK)
    timezone = rng.choice([NEW_YORK, NEW_YORK, dt.UTC, ZoneInfo("Asia/Kolkata")])
    return timestamp.astimezone(timezone).isoformat().replace("+00:00", "Z")


def _news_articles(rng: random.Random) -> list[tuple]:
    def generate_logits() -> list | None:
        if rng.random() < 0.05:
            return rng.choice(EDGE_CASE_LOGITS)
        shift = rng.choice([0, 0, 0, 800, -800])
        return [round(rng.gauss(0, 2), 2) + shift for _ in range(3)]

    symbol_pool = ["PLAIN"] * 4 + [
        "plain",
        "GAPS",
        "ZEROS",
        "HALTED",
        "FLAT",
        "ONE",
        'Ü, "B"',
        "NO_BARS",
    ]
    chain = [f"C{index:02d}" for index in rng.sample(range(40), 40)]
    symbol_lists = [
        sorted(set(rng.choices(symbol_pool, k=rng.choice([1, 1, 1, 2]))))
        for _ in range(1500)
    ]
    symbol_lists += [
        pair
        for pair in zip(chain, chain[1:], strict=False)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 3]))
    ]
    symbol_lists += [chain + ["WIDE"], chain[5:]]
    rows = []
    for article_id, symbols in enumerate(symbol_lists, start=2**40):
        published, title, logits = (
            _publish_time(rng),
            rng.choice(TITLES[:-1] * 20 + TITLES),
            generate_logits(),
        )
        fetched = FETCHED_AT + dt.timedelta(microseconds=rng.randrange(-3, 2))
        for _ in range(rng.choice([1] * 9 + [3])):
            comments, author = rng.choice([None, 0, 3, 3, 50]), rng.choice(
                [None, 1, 2, 3]
            )
            rows += [
                (
                    article_id,
                    symbol,
                    published,
                    title,
                    comments,
                    author,
                    logits,
                    fetched,
                )
                for symbol in symbols
            ]
            fetched, title, logits = (
                fetched + dt.timedelta(days=1),
                rng.choice(TITLES),
                generate_logits(),
            )
            published = rng.choice([published, _publish_time(rng)])
    return rows


def _news_pages(rng: random.Random) -> list[tuple]:
    def make_article() -> dict:
        attributes = {
            "publishOn": rng.choice(
                [_publish_time(rng)] * 20
                + ["2024-11-13T07:00:00Z", "2024-11-13T07:00:01Z"]
            ),
            "title": rng.choice(TITLES[:-1]),
            "commentCount": rng.choice([None, 4, 2**35, "many", {"n": 1}]),
            "isLockedPro": rng.choice([True, False, None, []]),
        }
        tickers = rng.choice([[], [{"id": "a"}, {"id": "b.c"}], None, "none"])
        author = rng.choice([None, {"id": "7"}, {"id": "x"}])
        relationships = {
            "author": {"data": author},
            "secondaryTickers": {"data": tickers},
        }
        article_id = rng.choice([str(2**40 + rng.randrange(400))] * 15 + [None, "abc"])
        return {
            "relationships": rng.choice([relationships] * 5 + [None, 5]),
            "id": article_id,
            "attributes": attributes,
        }

    def make_page() -> str:
        items = [
            rng.choice([make_article()] * 20 + [None, 3, {}, []]) for _ in range(30)
        ]
        return json.dumps({"meta": {}, "data": items}, indent=rng.choice([None, 2]))

    bad_payloads = [
        None,
        "",
        "[]",
        '{"data": {}}',
        '{"data": []}',
        "{'data': []}",
        make_page()[:-1],
        make_page() + "}",
        f"[{make_page()}]",
    ]
    responses = [
        (200, payload) for payload in bad_payloads + [make_page() for _ in range(30)]
    ] + [(None, make_page()), (429, make_page())]
    return [
        (
            page_id,
            rng.randrange(3),
            rng.choice(["plain", "plain", "zeros", "PLAIN"]),
            rng.choice([0, 1, 2, 3, 5] * 6 + [200]),
            FETCHED_AT + dt.timedelta(microseconds=rng.randrange(-1, 2)),
            *response,
        )
        for page_id, response in enumerate(responses)
    ]


def _model_signals(rng: random.Random) -> list[tuple]:
    signals_by_model = {
        "mixed": [-1, -1, 0, 1, 1, 1, None, 9],
        "long": [1],
        "short": [-1],
        "out": [0],
    }
    symbols = ["PLAIN", "plain", "GAPS", "ZEROS", "HALTED", "FLAT", "ONE", "NO_BARS"]
    days = [*WEEKDAYS[:1], *WEEKDAYS[70:], FIRST_DAY + dt.timedelta(4)]
    rows = [
        (symbol, model, day, rng.choice(signals))
        for symbol in symbols
        for model, signals in signals_by_model.items()
        for day in days
    ]
    # This series is short into one zero close and long into the next, so its equity becomes undefined.
    rows += [
        ("ZEROS", "both", day, -1 if index < 100 else 1)
        for index, day in enumerate(WEEKDAYS)
    ]
    return rows + [("ZEROS", "ruined", day, 1) for day in WEEKDAYS[89:95]]


def _team_exports() -> list[tuple]:
    columns = LANDED_TABLES["team_exports"].names
    counts = "{'neutral': 3}"
    valid_row = (
        "TEAM",
        FIRST_DAY,
        "True",
        0.5,
        0.25,
        0.25,
        4.0,
        "neutral",
        3.0,
        counts,
        "neutral",
        1.5,
        "News Day",
    )
    no_news = {"existing_news": "False", "day_type": "No News Day"}
    distributions = [
        None,
        "{}",
        '{ "positive" : 1 ,\'positive\':2,"other":5, "negative":007}',
        "{'Positive': 1, 'not positive': 2}",
        "{" + ", ".join(["'neutral': 1"] * 5000) + "}",
        "{'neutral': 1,}",
        "{'neutral': -1}",
        "{'neutral\": 1}",
        "{}\n",
        "exit()",
    ]
    overrides = [
        {},
        *[{"label_distribution": text} for text in distributions],
        *[{"sentiment_score": score} for score in (None, nan, -100.0, 100.1, -inf)],
        *[
            {**no_news, "sentiment_score": score}
            for score in (0.0, -0.0, None, nan, 2.0)
        ],
        *[
            {"article_count": count, "total_comments": count}
            for count in (None, nan, -1.0, 2.5, 2.0**63, inf)
        ],
        *[{"prob_neutral": probability} for probability in (None, nan, 0.505, 0.52)],
        {"prob_neutral": nan, "prob_positive": None, "prob_negative": None},
        *[
            {column: value}
            for column in ("existing_news", "day_type")
            for value in (None, "true")
        ],
        {"publish_date": None, "day_type": ""},
    ]
    return [
        tuple((dict(zip(columns, valid_row, strict=True)) | override).values())
        for override in overrides
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every landed table, adding duplicates to the tables that allow them."""
    rng = random.Random(seed)
    bars = _price_bars(rng)
    articles = _news_articles(rng)
    tables_allowing_duplicates = {
        "price_bars": bars,
        "bar_revisions": _bar_revisions(rng, bars),
        "intraday_bars": _intraday_bars(rng),
        "news_articles": articles,
        "model_signals": _model_signals(rng),
        "team_exports": _team_exports(),
    }
    titles = {article_id: title for article_id, _, _, title, *_ in articles[:400]}
    labels = ["positive", "negative", "neutral", "unsure", "Positive", None]
    tables = {
        name: rows + rng.sample(rows, len(rows) // 10)
        for name, rows in tables_allowing_duplicates.items()
    } | {
        "bar_lines": _bar_lines(),
        "news_pages": _news_pages(rng),
        "headline_labels": [
            (article_id, title, rng.choice(labels))
            for article_id, title in titles.items()
        ],
        "word_weights": [
            ("beats", 1.5, -0.5, 0.0),
            ("kelvin", 9.0, 0.0, 0.0),
            ("loss", -1.0, 2.0, 0.25),
            ("steady", 0.0, 0.5, 0.5),
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
