-- uses: seed_performance
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY games DESC, seed1, seed2)::INT AS place,
       seed1, seed2, games, team1_win_rate, mean_pred
FROM seed_performance
WHERE games >= 5
QUALIFY place <= 20
