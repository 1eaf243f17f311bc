-- uses: member_forecasts, member_weights
WITH blends AS (
    SELECT label, unnest(['simple_average', 'weighted_average']) AS method,
           unnest([avg(forecast), sum(weight * forecast) / sum(weight)]) AS pred
    FROM member_forecasts
    JOIN member_weights USING (model_name)
    WHERE label IS NOT NULL
    GROUP BY game_id, label
), ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM blends
    WINDOW ascending AS (PARTITION BY method ORDER BY round(pred, 9))
), scores AS (
    SELECT method, count(*) AS games, avg(pow(pred - label, 2)) AS brier,
           avg(-ln(greatest(CASE WHEN label = 1 THEN pred ELSE 1 - pred END, pow(2, -52)))) AS log_loss,
           (sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM ranked
    GROUP BY method
)
SELECT *, (SELECT model_name FROM member_weights ORDER BY brier, model_name LIMIT 1) AS best_model,
       (SELECT min(brier) FROM member_weights) AS best_brier,
       (SELECT min(brier) FROM member_weights) - scores.brier AS improvement
FROM scores
