-- Every game from both sides.
-- uses: numbered_games
SELECT league_id, gender, season, day_num, w_team_id AS team_id, l_team_id AS opponent_id,
       w_score AS points_for, l_score AS points_against, w_score - l_score AS margin, 1 AS win,
       CASE w_loc WHEN 'H' THEN 'H' WHEN 'A' THEN 'A' ELSE 'N' END AS venue, game_no
FROM numbered_games
UNION ALL
SELECT league_id, gender, season, day_num, l_team_id, w_team_id, l_score, w_score, l_score - w_score, 0,
       CASE w_loc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' ELSE 'N' END, game_no
FROM numbered_games
