-- uses: scored_forecasts
WITH counts AS (
    SELECT model_name, pred AS threshold, sum(label) AS positives, sum(1 - label) AS negatives
    FROM scored_forecasts
    GROUP BY ALL
    UNION ALL
    SELECT DISTINCT model_name, NULL, 0, 0 FROM scored_forecasts
)
SELECT model_name, row_number() OVER downwards - 1 AS point_no, threshold,
       (sum(positives) OVER downwards)::BIGINT AS true_pos, (sum(negatives) OVER downwards)::BIGINT AS false_pos,
       true_pos / nullif(sum(positives) OVER model, 0) AS tpr, false_pos / nullif(sum(negatives) OVER model, 0) AS fpr
FROM counts
WINDOW model AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)
