WITH {{daily}}
SELECT league, team_abbr, date, avg_sentiment, news_count, sentiment_std FROM daily
