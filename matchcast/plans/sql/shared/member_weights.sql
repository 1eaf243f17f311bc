-- Each member's Brier score and its weight in inverse proportion.
-- uses: member_forecasts
WITH briers AS (
    SELECT model_name, avg(pow(forecast - label, 2)) AS brier, 1 / greatest(coalesce(brier, 1), 1e-15) AS inverse
    FROM member_forecasts
    GROUP BY model_name
)
SELECT model_name, brier, inverse / sum(inverse) OVER () AS weight FROM briers
