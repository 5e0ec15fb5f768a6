WITH {{team_aggs}}
SELECT d.team_id, avg_rebounds, avg_assists, avg_fg_percentage, avg_three_point_percentage, avg_ft_percentage
FROM dir_ids d LEFT JOIN tagg USING (team_id)
