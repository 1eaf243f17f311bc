-- uses: latest_seasons, season_record, venue_splits
SELECT team_id, league_id, season, games IS NULL AS imputed,
       coalesce(win_pct, avg(win_pct) OVER league, 0.5) AS win_pct,
       coalesce(ppg, avg(ppg) OVER league, 70) AS ppg,
       coalesce(opp_ppg, avg(opp_ppg) OVER league, 70) AS opp_ppg,
       coalesce(margin_pg, avg(margin_pg) OVER league, 0) AS margin_pg,
       coalesce(margin_std, avg(margin_std) OVER league, 10) AS margin_std,
       coalesce(neutral_win_pct, avg(neutral_win_pct) OVER league, 0.5) AS neutral_win_pct,
       8 AS seed
FROM teams
LEFT JOIN latest_seasons USING (league_id)
LEFT JOIN season_record USING (league_id, season, team_id)
LEFT JOIN venue_splits USING (league_id, season, team_id)
WINDOW league AS (PARTITION BY league_id)
