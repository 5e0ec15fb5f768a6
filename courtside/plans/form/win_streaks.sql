WITH {{streaks}}
SELECT team_id, current_streak, longest_streak FROM streaks
