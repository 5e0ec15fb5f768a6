WITH {{team_aggs}}
SELECT team_id, conference_games, CASE WHEN conference_games > 0 THEN conference_wins / conference_games END AS conference_win_pct FROM tagg
