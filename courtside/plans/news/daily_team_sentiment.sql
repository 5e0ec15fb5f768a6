WITH {{daily}}
SELECT league, team_abbr, date, avg_sentiment, news_count, sentiment_std, avg_valence, avg_polarity, sentiment_3day, sentiment_7day, news_volume_3day FROM daily
