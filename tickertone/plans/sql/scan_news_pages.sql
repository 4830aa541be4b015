SELECT * FROM news_collection_job
