-- uses: listed_seasons, season_record, venue_splits, recent_form, adjusted_efficiency, elo_ratings
SELECT league_id, season, team_id, coalesce(r.games, 0) AS games,
       coalesce(wins, 0) AS wins, coalesce(win_streak, 0) AS win_streak,
       coalesce(win_pct, 0) AS win_pct, coalesce(ppg, 0) AS ppg,
       coalesce(opp_ppg, 0) AS opp_ppg, coalesce(margin_pg, 0) AS margin_pg,
       coalesce(margin_std, 0) AS margin_std, coalesce(home_win_pct, 0) AS home_win_pct,
       coalesce(away_win_pct, 0) AS away_win_pct, coalesce(neutral_win_pct, 0) AS neutral_win_pct,
       coalesce(f.recent_form, 0) AS recent_form, coalesce(sos, 0) AS sos,
       coalesce(off_eff, 0) AS off_eff, coalesce(def_eff, 0) AS def_eff,
       coalesce(net_eff, 0) AS net_eff, coalesce(adj_off_eff, 0) AS adj_off_eff,
       CASE WHEN r.games IS NULL THEN 0 ELSE adj_def_eff END AS adj_def_eff,
       CASE WHEN r.games IS NULL THEN 0 ELSE adj_net_eff END AS adj_net_eff,
       coalesce(elo, 1500) AS elo
FROM listed_seasons
LEFT JOIN season_record r USING (league_id, season, team_id)
LEFT JOIN venue_splits USING (league_id, season, team_id)
LEFT JOIN recent_form f USING (league_id, season, team_id)
LEFT JOIN adjusted_efficiency USING (league_id, season, team_id)
LEFT JOIN elo_ratings USING (league_id, season, team_id)
