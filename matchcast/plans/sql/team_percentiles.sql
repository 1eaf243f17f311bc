-- uses: listed_seasons, season_record, venue_splits, adjusted_efficiency
WITH metrics AS (
    SELECT league_id, season, team_id,
           unnest(['win_pct', 'ppg', 'margin_pg', 'off_eff', 'def_eff', 'neutral_win_pct', 'sos']) AS metric,
           coalesce(unnest([win_pct, ppg, margin_pg, off_eff, def_eff, neutral_win_pct, sos]), 0) AS metric_value
    FROM listed_seasons
    LEFT JOIN season_record USING (league_id, season, team_id)
    LEFT JOIN venue_splits USING (league_id, season, team_id)
    LEFT JOIN adjusted_efficiency USING (league_id, season, team_id)
)
SELECT *, CASE WHEN metric = 'def_eff' THEN 1 - cume_dist() OVER peers ELSE cume_dist() OVER peers END AS percentile
FROM metrics
WINDOW peers AS (PARTITION BY league_id, season, metric ORDER BY round(metric_value, 9))
