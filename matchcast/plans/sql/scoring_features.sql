-- uses: submission_template, advanced_matchups, conference_features, head_to_head
SELECT *
FROM (SELECT league_id, team1_id, team2_id, matchup_id, (gender = 'M')::INT AS is_men FROM submission_template)
JOIN (SELECT * EXCLUDE (game_id, season, label) FROM advanced_matchups WHERE game_id IS NULL)
    USING (league_id, team1_id, team2_id)
JOIN conference_features USING (league_id, team1_id, team2_id)
JOIN head_to_head USING (league_id, team1_id, team2_id)
