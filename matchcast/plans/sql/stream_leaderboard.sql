-- uses: scored_forecasts
WITH days AS (
    SELECT model_name, season, day_num, count(*) AS games FROM scored_forecasts GROUP BY ALL
), to_date AS (
    SELECT d.*, count(*) AS games_to_date, avg(squared_error) AS brier_to_date
    FROM days d
    JOIN scored_forecasts s ON s.model_name = d.model_name AND s.season = d.season AND s.day_num <= d.day_num
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY season, day_num ORDER BY round(brier_to_date, 9), model_name)::INT AS place
FROM to_date
