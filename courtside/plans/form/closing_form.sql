WITH {{streaks}}
SELECT team_id, last_5_wins FROM streaks
