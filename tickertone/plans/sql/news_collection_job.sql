SELECT * EXCLUDE (fetched_at, published) FROM page_articles WHERE published BETWEEN 1415862000 AND 1731481200
