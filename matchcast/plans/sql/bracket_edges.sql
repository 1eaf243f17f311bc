-- uses: slot_sides, current_forecasts
SELECT own.league_id, own.season, own.slot_code, own.side, own.team_id, team_name, other.team_id AS opponent_id,
       CASE WHEN own.team_id < other.team_id THEN coalesce(pred, 0.5) ELSE 1 - coalesce(pred, 0.5) END AS win_prob,
       CASE
           WHEN round(win_prob, 9) > 0.7 THEN 'strong_favourite'
           WHEN round(win_prob, 9) > 0.6 THEN 'moderate_favourite'
           WHEN round(win_prob, 9) > 0.4 THEN 'toss_up'
           WHEN round(win_prob, 9) > 0.3 THEN 'moderate_underdog'
           ELSE 'strong_underdog'
       END AS tier
FROM slot_sides own
JOIN slot_sides other
  ON other.league_id = own.league_id AND other.season = own.season
 AND other.slot_code = own.slot_code AND other.side <> own.side
LEFT JOIN teams t ON t.team_id = own.team_id
LEFT JOIN current_forecasts
  ON matchup_id = concat_ws('_', own.season, least(own.team_id, other.team_id), greatest(own.team_id, other.team_id))
WHERE own.team_id IS NOT NULL AND other.team_id IS NOT NULL
