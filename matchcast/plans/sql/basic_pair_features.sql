-- uses: submission_template, latest_seasons, season_record, venue_splits
WITH latest AS (
    SELECT * FROM latest_seasons
    JOIN season_record USING (league_id, season)
    JOIN venue_splits USING (league_id, season, team_id)
), stats AS (
    SELECT team_id, coalesce(win_pct, 0) AS win_pct, coalesce(ppg, 0) AS ppg, coalesce(opp_ppg, 0) AS opp_ppg,
           coalesce(margin_pg, 0) AS margin_pg, coalesce(neutral_win_pct, 0) AS neutral_win_pct,
           coalesce(margin_std, 0) AS margin_std
    FROM teams
    LEFT JOIN latest USING (league_id, team_id)
)
SELECT league_id, team1_id, team2_id, matchup_id, 0::DOUBLE AS seed_diff,
       a.win_pct - b.win_pct AS win_pct_diff, a.ppg - b.ppg AS ppg_diff, a.opp_ppg - b.opp_ppg AS opp_ppg_diff,
       a.win_pct AS team1_win_pct, b.win_pct AS team2_win_pct,
       a.ppg AS team1_ppg, b.ppg AS team2_ppg,
       a.opp_ppg AS team1_opp_ppg, b.opp_ppg AS team2_opp_ppg,
       a.margin_pg AS team1_margin_pg, b.margin_pg AS team2_margin_pg,
       a.neutral_win_pct AS team1_neutral_win_pct, b.neutral_win_pct AS team2_neutral_win_pct,
       a.margin_std AS team1_margin_std, b.margin_std AS team2_margin_std,
       (gender = 'M')::INT AS is_men
FROM submission_template
JOIN stats a ON a.team_id = team1_id
JOIN stats b ON b.team_id = team2_id
