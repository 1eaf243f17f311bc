-- Each league's latest season.
SELECT league_id, max(season) AS season FROM regular_results GROUP BY league_id
