-- Every ordered pair of a division, with the first team's chance.
-- uses: submission_template, write_submission
WITH pairs AS (
    SELECT league_id, team1_id, team2_id, w.pred FROM submission_template JOIN write_submission w USING (matchup_id)
)
SELECT league_id, team1_id AS team_id, team2_id AS opponent_id, pred AS p FROM pairs
UNION ALL
SELECT league_id, team2_id, team1_id, 1 - pred FROM pairs
