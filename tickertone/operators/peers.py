"""Peer relationships between symbols, based on article co-mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numeric import correlation
from tickertone.operators import graph
from tickertone.operators.joins import join_skewed
from tickertone.operators.series import with_simple_return
from tickertone.sources.schemas import ARTICLE_KEY
from tickertone.sources.workspace import materialize

MIN_SHARED_ARTICLES = 3
PAIR_KEY = ["symbol_a", "symbol_b"]

# Target symbols per salt bucket in the self-join, so an article with many symbols is spread across tasks.
_SYMBOLS_PER_SLICE = 128


def _shared_mentions(articles: DataFrame) -> DataFrame:
    """Return distinct mentions from multi-symbol articles, with each article's symbol count as ``width``.

    Articles with the same symbol set, such as daily market reports, are deduplicated by a 128-bit
    digest of that set. One representative is kept, with the group's article count as ``copies``.
    """
    # Filter nulls explicitly: the join would infer this filter on only one branch, preventing scan reuse.
    mentions = (
        articles.filter(F.col("article_id").isNotNull()).select(ARTICLE_KEY).distinct()
    )
    digest_cols = {
        f"digest_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "symbol"))
        for seed in range(2)
    }
    representatives = (
        mentions.groupBy("article_id")
        .agg(
            F.count("*").alias("width"),
            *[expr.alias(name) for name, expr in digest_cols.items()],
        )
        .filter(F.col("width") > 1)
        .groupBy("width", *digest_cols)
        .agg(F.min("article_id").alias("article_id"), F.count("*").alias("copies"))
    )
    return mentions.join(representatives.drop(*digest_cols), "article_id")


def _pair_counts(mentions: DataFrame) -> DataFrame:
    """Count the shared articles for each symbol pair in ``mentions`` using a salted self-join."""
    n_slices = F.ceil(F.col("width") / _SYMBOLS_PER_SLICE)
    symbol = F.col("symbol")
    left = mentions.select(
        "article_id",
        symbol.alias("symbol_a"),
        F.pmod(F.xxhash64(symbol), n_slices).alias("slice"),
    )
    right = mentions.select(
        "article_id",
        "copies",
        symbol.alias("symbol_b"),
        F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("slice"),
    )
    matches = left.join(right, ["article_id", "slice"]).filter(
        F.col("symbol_a") < F.col("symbol_b")
    )
    return matches.groupBy(PAIR_KEY).agg(F.sum("copies").alias("shared_articles"))


def _join_pair_attribute(
    pairs: DataFrame, by_symbol: DataFrame, column: str
) -> DataFrame:
    """Look up ``column`` for both symbols of each pair and add it as ``<column>_a`` and ``<column>_b``."""
    for side in "ab":
        lookup = by_symbol.select(
            F.col("symbol").alias(f"symbol_{side}"),
            F.col(column).alias(f"{column}_{side}"),
        )
        pairs = join_skewed(pairs, lookup, [f"symbol_{side}"], "left")
    return pairs


def _qualifying_pairs(articles: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return pairs whose exact ``shared_articles`` count meets both symbols' ``needed`` thresholds.

    A market-wide article would pair every symbol with every other. To avoid this, each symbol's articles are
    split into a prefix and a suffix, where the suffix holds fewer than ``needed`` articles with the largest
    ``width``. A qualifying pair must share an article in both prefixes (prefix filtering; Chaudhuri et al., 2006).
    Suffix articles are then looked up only for candidates where each symbol's ``articles`` count meets the
    other's threshold.
    """
    mentions = materialize(_shared_mentions(articles), "mentions")
    width_window = Window.partitionBy("symbol").orderBy(F.desc("width"))
    suffix_cutoffs = (
        mentions.groupBy("symbol", "width")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("so_far", F.sum("copies").over(width_window))
        .join(thresholds, "symbol")
        .filter(F.col("so_far") < F.col("needed"))
        .groupBy("symbol")
        .agg(F.min("width").alias("aside_from"))
    )
    in_suffix = (F.col("width") >= F.col("aside_from")).eqNullSafe(True)
    with_cutoffs = join_skewed(
        mentions, materialize(suffix_cutoffs, "set-aside"), ["symbol"], "left"
    )
    prefix = with_cutoffs.filter(~in_suffix)
    suffix = with_cutoffs.filter(in_suffix)
    sizes = thresholds.select("symbol", F.struct("articles", "needed").alias("size"))
    candidates = (
        _join_pair_attribute(_pair_counts(prefix), sizes, "size")
        .withColumn("needed", F.greatest("size_a.needed", "size_b.needed"))
        .filter(F.least("size_a.articles", "size_b.articles") >= F.col("needed"))
    )
    candidates = materialize(
        candidates.select(*PAIR_KEY, "needed", "shared_articles"), "candidates"
    )

    def find_suffix_matches(
        symbol_col: str, peer_col: str, peer_mentions: DataFrame
    ) -> DataFrame:
        probe = candidates.join(
            suffix.select(F.col("symbol").alias(symbol_col), "article_id", "copies"),
            symbol_col,
        )
        lookup = peer_mentions.select(F.col("symbol").alias(peer_col), "article_id")
        return probe.join(lookup, [peer_col, "article_id"], "left_semi").select(
            *PAIR_KEY, "needed", "copies"
        )

    return (
        candidates.union(find_suffix_matches("symbol_a", "symbol_b", mentions))
        .union(find_suffix_matches("symbol_b", "symbol_a", prefix))
        .groupBy(*PAIR_KEY, "needed")
        .agg(F.sum("shared_articles").alias("shared_articles"))
        .filter(F.col("shared_articles") >= F.col("needed"))
        .drop("needed")
    )


def shared_articles(
    articles: DataFrame, min_shared: int = MIN_SHARED_ARTICLES
) -> DataFrame:
    """Return symbol pairs that share at least ``min_shared`` articles, with exact counts."""
    return _qualifying_pairs(
        articles, _article_counts(articles).withColumn("needed", F.lit(min_shared))
    )


def _article_counts(articles: DataFrame) -> DataFrame:
    counts = articles.groupBy("symbol").agg(
        F.count_distinct("article_id").alias("articles")
    )
    return materialize(counts, "article-counts")


def _with_article_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each symbol's article count and the size of the union of their articles."""
    union_size = F.col("articles_a") + F.col("articles_b") - F.col("shared_articles")
    return _join_pair_attribute(pairs, counts, "articles").withColumn(
        "articles_of_either", union_size
    )


def find_co_mentioned_pairs(
    articles: DataFrame, bars: DataFrame, min_shared: int = MIN_SHARED_ARTICLES
) -> DataFrame:
    """Find symbol pairs that share articles and compute their return correlation on common trading days.

    Each pair is first joined to the returns of the symbol with fewer articles. The other symbol may appear
    in many pairs, so it is joined on symbol and date, which spreads its rows across dates to avoid skew.
    """
    symbol_a = F.col("symbol_a")
    symbol_b = F.col("symbol_b")
    a_is_minor = F.col("articles_a") <= F.col("articles_b")
    counts = _article_counts(articles)
    pairs = _with_article_counts(
        _qualifying_pairs(articles, counts.withColumn("needed", F.lit(min_shared))),
        counts,
    ).select(
        *PAIR_KEY,
        "shared_articles",
        (F.col("shared_articles") / F.col("articles_of_either")).alias("jaccard"),
        F.when(a_is_minor, symbol_a).otherwise(symbol_b).alias("minor"),
        F.when(a_is_minor, symbol_b).otherwise(symbol_a).alias("major"),
    )
    returns = (
        with_simple_return(bars)
        .select("symbol", "trade_date", "simple_return")
        .dropna()
        .hint("merge")
    )
    major_return = F.col("major_return")
    minor_return = F.when(major_return.isNotNull(), F.col("minor_return"))
    return (
        pairs.join(returns.toDF("minor", "trade_date", "minor_return"), "minor", "left")
        .join(
            returns.toDF("major", "trade_date", "major_return"),
            ["major", "trade_date"],
            "left",
        )
        .groupBy(*PAIR_KEY, "shared_articles", "jaccard")
        .agg(
            F.count(major_return).alias("common_days"),
            correlation(minor_return, major_return).alias("return_correlation"),
        )
    )


def find_peer_groups(
    articles: DataFrame, min_shared: int = MIN_SHARED_ARTICLES, min_percent: float = 2
) -> DataFrame:
    """Group symbols into connected components of the co-mention graph.

    An edge requires ``min_shared`` shared articles and a Jaccard similarity of at least ``min_percent``.
    The overlap must therefore cover at least ``min_percent`` of each symbol's own articles, which lets
    prefix filtering prune more mentions of heavily covered symbols before pairs are generated.
    """
    counts = _article_counts(articles)
    min_overlap = F.greatest(
        F.lit(min_shared), F.ceil(F.col("articles") * min_percent / 100)
    )
    pairs = _with_article_counts(
        _qualifying_pairs(articles, counts.withColumn("needed", min_overlap)), counts
    )
    is_edge = (
        F.col("shared_articles") * 100 >= F.col("articles_of_either") * min_percent
    )
    edges = materialize(pairs.filter(is_edge).select(PAIR_KEY), "links")
    members = graph.connected_components(edges, *PAIR_KEY).toDF(
        "symbol", "group_symbol"
    )
    group_sizes = members.groupBy("group_symbol").agg(
        (F.count("*") + 1).alias("group_size")
    )
    degrees = (
        graph.symmetrize_edges(edges, *PAIR_KEY)
        .groupBy("node")
        .count()
        .toDF("symbol", "direct_peers")
    )
    assignments = (
        counts.join(members, "symbol", "left")
        .join(degrees, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
    )
    return (
        join_skewed(assignments, group_sizes, ["group_symbol"], "left")
        .select("symbol", "group_symbol", "group_size", "direct_peers")
        .fillna({"group_size": 1, "direct_peers": 0})
    )


def sentiment_spillover(
    news_days: DataFrame,
    pairs: DataFrame,
    peer_weight: float = 0.5,
    tolerance: float = 5e-7,
) -> DataFrame:
    """Blend each symbol's mean monthly score with its peers' scores, weighted by shared article count."""
    keys = ["month_start", "node"]
    by_month = news_days.groupBy(
        F.trunc("publish_date", "month").alias("month_start"),
        F.col("symbol").alias("node"),
    )
    scores = materialize(
        by_month.agg(F.avg("sentiment_score").alias("own")), "monthly-scores"
    )
    active_nodes = scores.select(keys)
    active_pairs = pairs.join(
        active_nodes.toDF("month_start", "symbol_a"), "symbol_a"
    ).join(active_nodes.toDF("month_start", "symbol_b"), ["month_start", "symbol_b"])
    edges = graph.symmetrize_edges(
        active_pairs.withColumnRenamed("shared_articles", "weight"),
        *PAIR_KEY,
        "month_start",
        "weight",
    )
    blended = graph.blend_with_peers(
        scores, edges, ["month_start"], peer_weight, tolerance
    )
    return scores.join(blended, keys, "left").select(
        F.col("node").alias("symbol"),
        "month_start",
        F.col("own").alias("own_score"),
        F.coalesce("peers", F.lit(0)).alias("peers"),
        F.coalesce("blended", "own").alias("blended_score"),
    )
