-- uses: elo_ratings
WITH chances AS (
    SELECT g.season, gender, 1 / (1 + pow(10, (coalesce(l.elo, 1500) - coalesce(w.elo, 1500)) / 400)) AS q
    FROM tourney_results g
    LEFT JOIN elo_ratings w ON w.league_id = g.league_id AND w.season = g.season AND w.team_id = w_team_id
    LEFT JOIN elo_ratings l ON l.league_id = g.league_id AND l.season = g.season AND l.team_id = l_team_id
)
SELECT season, gender, count(*) AS games, avg(pow(1 - q, 2)) AS brier, avg(-ln(q)) AS log_loss,
       avg((q > 0.5)::INT) AS accuracy
FROM chances
GROUP BY season, gender
