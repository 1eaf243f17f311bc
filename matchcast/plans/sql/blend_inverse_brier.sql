-- uses: member_forecasts, member_weights
SELECT game_id, label, sum(weight * forecast) AS pred
FROM member_forecasts
JOIN member_weights USING (model_name)
WHERE game_id IN (SELECT game_id FROM game_forecasts)
GROUP BY game_id, label
