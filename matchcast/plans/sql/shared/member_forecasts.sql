-- Every member's forecast of every game, 0.5 where it has no valid one.
-- uses: tourney_games
WITH wanted AS (
    SELECT game_id, unnest((SELECT list(DISTINCT model_name) FROM game_forecasts)) AS model_name
    FROM (SELECT game_id FROM game_forecasts UNION SELECT game_id FROM tourney_results)
)
SELECT game_id, model_name, label, CASE WHEN pred BETWEEN 0 AND 1 THEN pred ELSE 0.5 END AS forecast
FROM wanted
LEFT JOIN game_forecasts USING (game_id, model_name)
LEFT JOIN tourney_games USING (game_id)
