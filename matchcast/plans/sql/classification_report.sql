-- uses: scored_forecasts
WITH called AS (
    SELECT model_name, label, (pred > 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM scored_forecasts
), classes AS (
    SELECT model_name, class::TEXT AS row_name, count(*) FILTER (label = class) AS support,
           coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS "precision",
           coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           avg((predicted = label)::INT) AS accuracy
    FROM called
    GROUP BY model_name, class
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', sum(support)::BIGINT, avg("precision"), avg(recall), avg(f1), max(accuracy)
FROM classes
GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(support)::BIGINT, sum(support * "precision") / sum(support),
       sum(support * recall) / sum(support), sum(support * f1) / sum(support), max(accuracy)
FROM classes
GROUP BY model_name
