import random
from collections import Counter
from itertools import combinations, pairwise, product
from unittest import mock

import numpy as np
import pytest

from tests.support import assert_same_rows, expected_rows
from tickertone.operators import graph, peers
from tickertone.plans import research
from tickertone.sources.schemas import LONG, TEXT, schema
from tickertone.sources.tables import create_local_dataframe


@pytest.mark.parametrize("min_shared", [1, 3, 5])
def test_shared_articles_match_brute_force_pair_counts(spark, min_shared):
    rng = random.Random(min_shared)
    symbols = [f"S{i}" for i in range(200)]
    symbol_lists = [
        rng.sample(symbols, rng.choice([1, 2, 3, 8, 20])) for _ in range(150)
    ]
    symbol_lists += [symbols[n:] for n in (0, 30, 60)]
    symbol_lists += [symbols[:170]] * 2 + symbol_lists[:40] + symbol_lists[:20]
    counts = Counter(
        pair
        for symbol_list in symbol_lists
        for pair in combinations(sorted(symbol_list), 2)
    )
    rows = [
        (symbol, article_id)
        for article_id, symbol_list in enumerate(symbol_lists)
        for symbol in symbol_list
    ]
    pairs_df = peers.shared_articles(
        create_local_dataframe(spark, rows * 2, schema(symbol=TEXT, article_id=LONG)),
        min_shared,
    )
    assert_same_rows(
        pairs_df,
        [(*pair, count) for pair, count in counts.items() if count >= min_shared],
    )


def test_market_wide_articles_are_counted_without_pairing_all_symbols(spark):
    market_wide_df = spark.range(200_000).selectExpr(
        "string(id DIV 2) AS symbol", "id % 2 AS article_id"
    )
    two_symbol_df = create_local_dataframe(
        spark, [("17", 2), ("42", 2)], market_wide_df.schema
    )
    assert_same_rows(
        peers.shared_articles(market_wide_df.union(two_symbol_df)), [("17", "42", 3)]
    )


def test_identical_symbol_lists_are_deduplicated_before_pairing(spark):
    reports_df = spark.range(300 * 2_000).selectExpr(
        "string(id % 300) AS symbol", "id DIV 300 AS article_id"
    )
    assert_same_rows(
        peers.shared_articles(reports_df).groupBy("shared_articles").count(),
        [(2_000, 300 * 299 // 2)],
    )


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(4).sample(range(600), 600)
    chains = [nodes[:500], nodes[500:598], nodes[598:]]
    edges_df = create_local_dataframe(
        spark,
        [edge for chain in chains for edge in pairwise(chain)],
        schema(a=LONG, b=LONG),
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(graph.connected_components(edges_df, "a", "b"), expected)


def test_spillover_matches_monthly_linear_system_solution(spark, awkward_dir):
    daily_pdf = expected_rows(awkward_dir, "daily_sentiment").to_pandas()
    pairs = expected_rows(awkward_dir, "symbol_pairs").to_pylist()
    shared_counts = {
        (pair["symbol_a"], pair["symbol_b"]): pair["shared_articles"] for pair in pairs
    }
    expected = []
    for month, month_pdf in daily_pdf.groupby(
        daily_pdf.publish_date.map(lambda date: date.replace(day=1))
    ):
        means = month_pdf.groupby("symbol").sentiment_score.mean()
        weights = np.array(
            [
                [shared_counts.get((min(a, b), max(a, b)), 0) for b in means.index]
                for a in means.index
            ]
        )
        peer_counts = np.count_nonzero(weights, axis=1)
        weights += np.diag(peer_counts == 0)
        blended = np.linalg.solve(
            np.eye(len(means)) - 0.5 * weights / weights.sum(axis=1, keepdims=True),
            0.5 * means,
        )
        expected += zip(
            means.index, [month] * len(means), means, peer_counts, blended, strict=True
        )
    assert_same_rows(
        research.sentiment_spillover(spark, str(awkward_dir)), expected, tolerance=1e-6
    )


def test_peer_links_match_brute_force_when_many_articles_are_pruned(spark):
    rng = random.Random(7)
    symbols = [f"S{i:02}" for i in range(40)]
    symbol_lists = [
        rng.choices(symbols, range(1, 41), k=rng.choice([1, 2, 3, 5, 9]))
        for _ in range(500)
    ]
    symbol_lists += [rng.sample(symbols, size) for size in range(20, 32)]
    articles = {
        symbol: {i for i, mentioned in enumerate(symbol_lists) if symbol in mentioned}
        for symbol in symbols
    }
    pairs = combinations(symbols, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(articles[a] & articles[b]) * 100
        >= max(300, 12 * len(articles[a] | articles[b]))
    ]
    rows = [
        (symbol, article_id) for symbol in symbols for article_id in articles[symbol]
    ]
    groups_df = peers.find_peer_groups(
        create_local_dataframe(spark, rows, schema(symbol=TEXT, article_id=LONG)),
        min_percent=12,
    )
    assert 100 < len(edges) < 700
    expected = [(symbol, sum(symbol in edge for edge in edges)) for symbol in symbols]
    assert_same_rows(groups_df.select("symbol", "direct_peers"), expected)


def test_three_market_wide_articles_do_not_pair_high_coverage_symbols(spark):
    n_symbols = 20_000
    single_symbol_df = spark.range(n_symbols * 150).selectExpr(
        f"string(id % {n_symbols}) AS symbol", "id + 100 AS article_id"
    )
    market_wide_df = spark.range(n_symbols * 3).selectExpr(
        "string(id DIV 3) AS symbol", "id % 3 AS article_id"
    )
    two_symbol_df = create_local_dataframe(
        spark, product(("17", "42"), range(3, 8)), single_symbol_df.schema
    )
    original_pair_counts = peers._pair_counts
    candidate_counts = []

    def pair_counts_spy(mentions_df):
        candidate_counts.append(original_pair_counts(mentions_df).count())
        return original_pair_counts(mentions_df)

    with mock.patch.object(peers, "_pair_counts", pair_counts_spy):
        groups_df = peers.find_peer_groups(
            single_symbol_df.union(market_wide_df).union(two_symbol_df)
        )
    assert candidate_counts == [1]
    assert_same_rows(
        groups_df.where("group_size > 1"), [("17", "17", 2, 1), ("42", "17", 2, 1)]
    )
