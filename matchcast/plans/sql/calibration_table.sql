-- uses: scored_forecasts
SELECT model_name, len(list_filter(range(1, 10), lambda edge: edge / 10 < pred))::INT AS bin,
       count(*) AS games, avg(pred) AS mean_pred, avg(label) AS observed_rate
FROM scored_forecasts
GROUP BY 1, 2
