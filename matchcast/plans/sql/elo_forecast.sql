-- uses: submission_template, elo_ratings, latest_seasons
WITH latest AS (SELECT * FROM elo_ratings JOIN latest_seasons USING (league_id, season))
SELECT p.league_id, team1_id, team2_id, matchup_id, coalesce(a.elo, 1500) AS team1_elo,
       coalesce(b.elo, 1500) AS team2_elo, 1 / (1 + pow(10, (team2_elo - team1_elo) / 400)) AS pred
FROM submission_template p
LEFT JOIN latest a ON a.league_id = p.league_id AND a.team_id = team1_id
LEFT JOIN latest b ON b.league_id = p.league_id AND b.team_id = team2_id
