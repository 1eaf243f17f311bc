-- uses: submission_template, game_sides
WITH meetings AS (
    SELECT team_id AS team1_id, opponent_id AS team2_id, count(*) AS games, avg(win) AS win_pct, avg(margin) AS margin,
           max(day_num) AS last_day, first(win ORDER BY day_num DESC, season DESC, win) AS last_win
    FROM game_sides
    WHERE team_id < opponent_id
    GROUP BY team_id, opponent_id
)
SELECT league_id, team1_id, team2_id, coalesce(games, 0) AS h2h_games, coalesce(win_pct, 0.5) AS h2h_win_pct,
       coalesce(margin, 0) AS h2h_margin, coalesce(132 - last_day, 999) AS h2h_day_gap,
       coalesce(2 * last_win - 1, 0) AS h2h_last_winner
FROM submission_template
LEFT JOIN meetings USING (team1_id, team2_id)
