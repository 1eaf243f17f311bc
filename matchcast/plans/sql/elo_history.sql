-- uses: numbered_games, elo_steps
SELECT league_id, season, game_no, day_num, w_team_id, l_team_id, w_elo, l_elo, expected, elo_change
FROM numbered_games
JOIN elo_steps USING (league_id, season, game_no)
