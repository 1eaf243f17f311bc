-- uses: current_forecasts
WITH spelled_right AS MATERIALIZED (
    SELECT * FROM current_forecasts
    WHERE regexp_full_match(matchup_id, '(0|[1-9][0-9]{0,8})(_(0|[1-9][0-9]{0,17})){2}')
), pairs AS (
    SELECT split_part(matchup_id, '_', 1)::INT AS season, split_part(matchup_id, '_', 2)::BIGINT AS team1_id,
           split_part(matchup_id, '_', 3)::BIGINT AS team2_id, pred
    FROM spelled_right
)
SELECT season, team1_id, team2_id, a.team_name AS team1_name, b.team_name AS team2_name,
       pred AS team1_win_prob, 1 - pred AS team2_win_prob,
       row_number() OVER (PARTITION BY season ORDER BY pred DESC, team1_id, team2_id) AS place
FROM pairs
LEFT JOIN teams a ON a.team_id = team1_id
LEFT JOIN teams b ON b.team_id = team2_id
WHERE team1_id < team2_id
