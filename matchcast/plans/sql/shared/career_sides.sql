-- Finished two-sided games from both sides.
WITH finished AS (SELECT * FROM sided_games WHERE team1_score IS NOT NULL AND team2_score IS NOT NULL)
SELECT team1_id AS team_id, team2_id AS opponent_id, team1_score AS own, team2_score AS other FROM finished
UNION ALL
SELECT team2_id, team1_id, team2_score, team1_score FROM finished
