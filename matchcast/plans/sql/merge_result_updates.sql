-- uses: deciding_updates
SELECT r.*, NULL::BIGINT AS update_id
FROM regular_results r
ANTI JOIN deciding_updates u
  ON u.league_id = r.league_id AND u.season = r.season AND u.day_num = r.day_num
 AND u.team1_id = least(r.w_team_id, r.l_team_id) AND u.team2_id = greatest(r.w_team_id, r.l_team_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, team1_id, team2_id) FROM deciding_updates WHERE change_type = 'upsert'
