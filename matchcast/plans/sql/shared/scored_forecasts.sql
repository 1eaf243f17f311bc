-- Valid game forecasts that have a result.
-- uses: tourney_games
SELECT game_id, model_name, season, day_num, pred, label, pow(pred - label, 2) AS squared_error,
       -ln(greatest(CASE WHEN label = 1 THEN pred ELSE 1 - pred END, pow(2, -52))) AS surprise
FROM game_forecasts
JOIN tourney_games USING (game_id)
WHERE pred BETWEEN 0 AND 1
