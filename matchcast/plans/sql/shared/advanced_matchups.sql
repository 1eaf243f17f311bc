-- Advanced features of all tournament games, and (without a game id) of all pairs in the newest season.
-- uses: tourney_games, submission_template, team_season_stats, parse_seeds
WITH matchups AS (
    SELECT game_id, league_id, season, team1_id, team2_id, label FROM tourney_games
    UNION ALL
    SELECT NULL, league_id, (SELECT max(season) FROM regular_results), team1_id, team2_id, NULL FROM submission_template
), stats AS (
    SELECT *, seed_value AS seed FROM team_season_stats FULL JOIN parse_seeds USING (league_id, season, team_id)
), sided AS (
    SELECT g.*,
           coalesce(a.seed, 16) AS team1_seed,
           coalesce(a.win_pct, 0.5) AS team1_win_pct,
           coalesce(a.ppg, 70) AS team1_ppg,
           coalesce(a.opp_ppg, 70) AS team1_opp_ppg,
           coalesce(a.margin_pg, 0) AS team1_margin_pg,
           coalesce(a.neutral_win_pct, 0.5) AS team1_neutral_win_pct,
           coalesce(a.recent_form, 0.5) AS team1_recent_form,
           coalesce(a.off_eff, 100) AS team1_off_eff,
           coalesce(a.def_eff, 100) AS team1_def_eff,
           coalesce(a.net_eff, 0) AS team1_net_eff,
           coalesce(a.sos, 0.5) AS team1_sos,
           coalesce(a.adj_off_eff, 100) AS team1_adj_off_eff,
           coalesce(a.adj_def_eff, 100) AS team1_adj_def_eff,
           coalesce(a.adj_net_eff, 0) AS team1_adj_net_eff,
           coalesce(a.elo, 1500) AS team1_elo,
           coalesce(b.seed, 16) AS team2_seed,
           coalesce(b.win_pct, 0.5) AS team2_win_pct,
           coalesce(b.ppg, 70) AS team2_ppg,
           coalesce(b.opp_ppg, 70) AS team2_opp_ppg,
           coalesce(b.margin_pg, 0) AS team2_margin_pg,
           coalesce(b.neutral_win_pct, 0.5) AS team2_neutral_win_pct,
           coalesce(b.recent_form, 0.5) AS team2_recent_form,
           coalesce(b.off_eff, 100) AS team2_off_eff,
           coalesce(b.def_eff, 100) AS team2_def_eff,
           coalesce(b.net_eff, 0) AS team2_net_eff,
           coalesce(b.sos, 0.5) AS team2_sos,
           coalesce(b.adj_off_eff, 100) AS team2_adj_off_eff,
           coalesce(b.adj_def_eff, 100) AS team2_adj_def_eff,
           coalesce(b.adj_net_eff, 0) AS team2_adj_net_eff,
           coalesce(b.elo, 1500) AS team2_elo
    FROM matchups g
    LEFT JOIN stats a ON a.league_id = g.league_id AND a.season = g.season AND a.team_id = team1_id
    LEFT JOIN stats b ON b.league_id = g.league_id AND b.season = g.season AND b.team_id = team2_id
)
SELECT game_id, league_id, season, team1_id, team2_id, label,
       team1_seed - team2_seed AS seed_diff,
       team1_win_pct - team2_win_pct AS win_pct_diff,
       team1_ppg - team2_ppg AS ppg_diff,
       team1_opp_ppg - team2_opp_ppg AS opp_ppg_diff,
       team1_margin_pg - team2_margin_pg AS margin_pg_diff,
       team1_recent_form - team2_recent_form AS recent_form_diff,
       team1_off_eff - team2_off_eff AS off_eff_diff,
       team1_def_eff - team2_def_eff AS def_eff_diff,
       team1_net_eff - team2_net_eff AS net_eff_diff,
       team1_sos - team2_sos AS sos_diff,
       team1_adj_off_eff - team2_adj_off_eff AS adj_off_eff_diff,
       team1_adj_def_eff - team2_adj_def_eff AS adj_def_eff_diff,
       team1_adj_net_eff - team2_adj_net_eff AS adj_net_eff_diff,
       team1_elo - team2_elo AS elo_diff,
       sided.* EXCLUDE (game_id, league_id, season, team1_id, team2_id, label),
       elo_diff * win_pct_diff AS elo_x_win_pct,
       team1_off_eff - team2_def_eff AS off_vs_def,
       team1_def_eff - team2_off_eff AS def_vs_off,
       1 / (1 + pow(10, -elo_diff / 400)) AS elo_prob,
       CASE WHEN seed_diff > 0 THEN adj_net_eff_diff * seed_diff ELSE 0 END AS upset_potential
FROM sided
