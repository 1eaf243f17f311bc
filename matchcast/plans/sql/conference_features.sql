-- uses: submission_template, conference_strength
WITH members AS (
    SELECT DISTINCT league_id, team_id, conf_abbrev, rating
    FROM team_conferences
    LEFT JOIN conference_strength USING (league_id, conf_abbrev)
    WHERE season = (SELECT max(season) FROM regular_results)
)
SELECT p.league_id, team1_id, team2_id,
       coalesce(a.conf_abbrev, 'Unknown') AS team1_conf, coalesce(b.conf_abbrev, 'Unknown') AS team2_conf,
       (team1_conf = team2_conf)::INT AS same_conference,
       coalesce(a.rating, 0.5) AS team1_conf_strength, coalesce(b.rating, 0.5) AS team2_conf_strength,
       team1_conf_strength - team2_conf_strength AS conf_strength_diff
FROM submission_template p
LEFT JOIN members a ON a.league_id = p.league_id AND a.team_id = team1_id
LEFT JOIN members b ON b.league_id = p.league_id AND b.team_id = team2_id
