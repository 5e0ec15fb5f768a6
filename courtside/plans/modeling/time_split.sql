WITH {{time_split}}
SELECT game_id, split FROM splits
