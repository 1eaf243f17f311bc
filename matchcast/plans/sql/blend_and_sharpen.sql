SELECT game_id, count(*) FILTER (pred BETWEEN 0 AND 1) AS members,
       coalesce(avg(pred) FILTER (pred BETWEEN 0 AND 1), 0.5) AS mean_pred,
       coalesce(avg(pred) FILTER (pred > 0 AND pred <= 1), 0.5) AS positive_mean,
       pow(positive_mean, 1.5) / (pow(positive_mean, 1.5) + pow(1 - positive_mean, 1.5)) AS sharpened,
       (round(mean_pred, 9) >= 0.5)::INT AS predicted_class
FROM game_forecasts
GROUP BY game_id
