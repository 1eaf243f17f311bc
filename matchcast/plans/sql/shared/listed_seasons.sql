-- Every listed team in every season of its league.
SELECT league_id, season, team_id
FROM teams
JOIN (SELECT DISTINCT league_id, season FROM regular_results) USING (league_id)
