WITH bounds AS (
    SELECT symbol, min(trade_date) AS first_bar, max(trade_date) AS last_bar FROM labelled_features_job GROUP BY symbol
), fates AS (
    SELECT article.symbol,
        CASE WHEN sentiment_label IS NULL OR publish_date IS NULL THEN 'unusable'
            WHEN first_bar IS NULL THEN 'no_prices'
            WHEN publish_date NOT BETWEEN first_bar AND last_bar THEN 'clipped'
            WHEN trade_date IS NULL THEN 'no_bar' ELSE 'joined' END AS fate
    FROM scored_articles article
    LEFT JOIN bounds USING (symbol)
    LEFT JOIN labelled_features_job bar ON bar.symbol = article.symbol AND trade_date = publish_date
)
SELECT symbol, fate, count(*) AS articles, count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS article_share
FROM fates GROUP BY symbol, fate
