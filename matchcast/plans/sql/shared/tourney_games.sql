-- Tournament games with the lower id first.
SELECT *, least(w_team_id, l_team_id) AS team1_id, greatest(w_team_id, l_team_id) AS team2_id,
       (w_team_id < l_team_id)::INT AS label, (gender = 'M')::INT AS is_men
FROM tourney_results
