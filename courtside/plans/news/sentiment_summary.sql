WITH {{daily}},
a AS (SELECT count(*) AS articles, count(*) FILTER (WHERE len(mentioned_teams) > 0) AS articles_with_mentions,
             min(published_date) AS first_date, max(published_date) AS last_date FROM ment),
d AS (SELECT count(*) AS team_days, count(DISTINCT (league, team_abbr)) AS teams, avg(avg_sentiment) AS mean_daily,
             min(avg_sentiment) AS min_daily, max(avg_sentiment) AS max_daily FROM daily)
SELECT * FROM a, d
