SELECT 'columns' AS rule_name, 0::BIGINT AS violations, true AS passed
UNION ALL
SELECT rule_name, (SELECT count(*) FROM checked_exports WHERE breaks[rule_name]) AS violations,
    NOT EXISTS (SELECT 1 FROM checked_exports WHERE breaks[rule_name])
FROM unnest([
    'score_range', 'news_flag', 'day_type', 'publish_date', 'article_count', 'probabilities', 'label_distribution',
    'no_news_score'
]) rules(rule_name)
