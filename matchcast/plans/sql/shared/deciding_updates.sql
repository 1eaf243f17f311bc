-- For each game key, the valid update that was issued last.
SELECT *, least(w_team_id, l_team_id) AS team1_id, greatest(w_team_id, l_team_id) AS team2_id
FROM result_updates
WHERE change_type = 'delete' OR (change_type = 'upsert' AND w_score IS NOT NULL AND l_score IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY league_id, season, day_num, team1_id, team2_id ORDER BY update_id DESC) = 1
