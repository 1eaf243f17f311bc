-- uses: deciding_updates
SELECT league_id, season, day_num, team1_id, team2_id, update_id, change_type = 'delete' AS deleted,
       CASE WHEN NOT deleted THEN w_team_id END AS w_team_id,
       CASE WHEN NOT deleted THEN w_score END AS w_score,
       CASE WHEN NOT deleted THEN l_score END AS l_score
FROM deciding_updates
