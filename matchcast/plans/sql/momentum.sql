-- uses: faced_opponents
WITH recent AS (
    SELECT *, count(*) OVER (PARTITION BY league_id, season, team_id) AS n,
           0.5 + 0.5 * (n - recency) / greatest(n - 1, 1) AS weight
    FROM faced_opponents
    WHERE recency <= 10
)
SELECT league_id, season, team_id, count(*) AS recent_games, CASE
    WHEN count(*) = 1 THEN 0
    ELSE (sum(weight * win) / sum(weight) + 0.01 * sum(weight * margin * strength) / sum(weight)) / 1.01
END AS momentum
FROM recent
GROUP BY league_id, season, team_id
