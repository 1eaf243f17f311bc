-- Tournament games from both sides.
SELECT league_id, season, round_num, w_team_id AS team_id, l_team_id AS opponent_id, 1 AS win FROM tourney_results
UNION ALL
SELECT league_id, season, round_num, l_team_id, w_team_id, 0 FROM tourney_results
