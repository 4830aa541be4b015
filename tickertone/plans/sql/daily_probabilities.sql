SELECT symbol, publish_date, prob_positive, prob_negative, prob_neutral FROM daily_sentiment
