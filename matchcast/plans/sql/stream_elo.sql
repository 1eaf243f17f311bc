-- uses: game_sides, elo_steps
SELECT league_id, season, team_id, count(*) AS games, max(day_num) AS last_day_num,
       arg_max(CASE WHEN win = 1 THEN w_elo + elo_change ELSE l_elo - elo_change END, game_no) AS elo
FROM game_sides
JOIN elo_steps USING (league_id, season, game_no)
GROUP BY ALL
