WITH {{results}},
t AS (SELECT count(DISTINCT t) AS teams FROM (SELECT home_team_id AS t FROM results UNION ALL SELECT away_team_id FROM results))
SELECT count(*) AS games, min(event_time) AS first_game, max(event_time) AS last_game,
       list_sort(list_distinct(list(season_year::VARCHAR))) AS seasons, any_value(t.teams) AS teams,
       avg(home_win) AS home_win_rate
FROM results, t
