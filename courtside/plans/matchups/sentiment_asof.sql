WITH {{asof}}
SELECT * FROM asof_games
