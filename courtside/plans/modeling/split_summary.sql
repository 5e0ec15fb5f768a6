WITH {{time_split}}
SELECT split, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share, min(event_time) AS first_game,
       max(event_time) AS last_game, avg(home_win) AS home_win_rate
FROM splits GROUP BY split
