WITH judged AS (
    SELECT model_name, barrier_label AS truth,
        unnest(['base', 'adjusted']) AS strategy, unnest([predicted_signal, adjusted_signal]) AS predicted
    FROM sentiment_override JOIN volatility_barrier_labels USING (symbol, trade_date)
    WHERE barrier_label IS NOT NULL
), counted AS (
    SELECT model_name, strategy, class, count(*) FILTER (truth = class) AS support,
        count(*) FILTER (predicted = class) AS claimed, count(*) FILTER (truth = class AND predicted = class) AS hits
    FROM judged, unnest([-1, 0, 1]) classes(class)
    WHERE class IN (truth, predicted)
    GROUP BY ALL
), scored AS (
    SELECT *, if(claimed = 0, 0, hits / claimed) AS p, if(support = 0, 0, hits / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counted
)
SELECT model_name, strategy, class::VARCHAR AS report_line, p AS precision_score, r AS recall_score, f AS f1_score, support
FROM scored
UNION ALL
SELECT model_name, strategy, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM scored GROUP BY model_name, strategy
UNION ALL
SELECT model_name, strategy, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f * support) / sum(support), sum(support)::BIGINT
FROM scored GROUP BY model_name, strategy
UNION ALL
SELECT model_name, strategy, 'accuracy', sum(hits) / sum(support), sum(hits) / sum(support), sum(hits) / sum(support),
    sum(support)::BIGINT
FROM scored GROUP BY model_name, strategy
