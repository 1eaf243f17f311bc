-- uses: scored_forecasts
WITH ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM scored_forecasts
    WINDOW ascending AS (PARTITION BY model_name, season ORDER BY pred)
)
SELECT model_name, season, count(*) AS games, avg(squared_error) AS brier, avg(surprise) AS log_loss,
       (sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM ranked
GROUP BY model_name, season
