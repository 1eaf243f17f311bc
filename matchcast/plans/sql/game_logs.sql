-- uses: faced_opponents
SELECT league_id, season, team_id, count(*) AS games,
       list(win ORDER BY game_no) FILTER (recency <= 10) AS last_results,
       list(margin ORDER BY game_no) AS margins, list(strength ORDER BY game_no) AS opponent_strengths
FROM faced_opponents
GROUP BY league_id, season, team_id
