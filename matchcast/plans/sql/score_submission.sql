-- uses: tourney_games, current_forecasts
SELECT season, count(*) AS games, count(*) - count(pred) AS defaulted_games,
       avg(pow(coalesce(pred, 0.5) - label, 2)) AS brier
FROM tourney_games
LEFT JOIN current_forecasts ON matchup_id = concat_ws('_', season, team1_id, team2_id)
GROUP BY season
