-- uses: parse_matchup_ids
SELECT team_id, count(*) AS mentions, team_id IN (SELECT team_id FROM teams) AS known
FROM (SELECT unnest([team1_id, team2_id]) AS team_id FROM parse_matchup_ids WHERE status = 'ok')
GROUP BY team_id
