WITH {{results}}, {{team_docs}},
played AS (
  SELECT c.season, r.league_slug AS league, t.team_id, t.win
  FROM results r
  JOIN season_calendar c ON r.request_date BETWEEN c.start_date AND c.end_date,
  LATERAL (SELECT r.home_team_id AS team_id, r.home_win AS win UNION ALL SELECT r.away_team_id, r.away_win) t
  WHERE r.status = 'Final' AND t.team_id IS NOT NULL
),
record AS (
  SELECT season, league, team_id, count(*) AS games, sum(win)::BIGINT AS wins, count(*) - sum(win)::BIGINT AS losses
  FROM played GROUP BY ALL
),
placed AS (
  SELECT r.*, coalesce(p.conference, 'Unknown') AS conference, wins / games AS win_pct
  FROM record r LEFT JOIN profiles p USING (team_id)
)
SELECT season, league, conference, team_id, games, wins, losses, win_pct,
       (max(wins - losses) OVER (PARTITION BY season, league, conference) - (wins - losses)) / 2 AS games_behind,
       1 + (SELECT count(*) FROM placed b WHERE b.season = a.season AND b.league = a.league
            AND b.conference = a.conference AND b.win_pct > a.win_pct) AS place
FROM placed a
