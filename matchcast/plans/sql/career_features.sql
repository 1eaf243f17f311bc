-- uses: tourney_games, tourney_sides, career_record, career_efficiency
WITH earlier AS (
    SELECT now.team_id, now.season, count(DISTINCT past.season) AS appearances, sum(past.win) AS tourney_wins,
           count(DISTINCT past.season) FILTER (past.round_num >= 5) AS semifinals,
           count(*) FILTER (past.win = 1 AND past.round_num = 6) AS titles
    FROM (SELECT DISTINCT team_id, season FROM tourney_sides) now
    LEFT JOIN tourney_sides past ON past.team_id = now.team_id AND past.season < now.season
    GROUP BY now.team_id, now.season
), known AS (
    SELECT * FROM earlier JOIN career_efficiency USING (team_id) LEFT JOIN career_record USING (team_id)
)
SELECT game_id, g.season, team1_id, team2_id, label,
       (coalesce(a.games, 0) - coalesce(b.games, 0))::DOUBLE AS games_diff,
       (coalesce(a.wins, 0) - coalesce(b.wins, 0))::DOUBLE AS wins_diff,
       (coalesce(a.losses, 0) - coalesce(b.losses, 0))::DOUBLE AS losses_diff,
       (coalesce(a.points_for, 0) - coalesce(b.points_for, 0))::DOUBLE AS points_for_diff,
       (coalesce(a.points_against, 0) - coalesce(b.points_against, 0))::DOUBLE AS points_against_diff,
       (coalesce(a.win_pct, 0) - coalesce(b.win_pct, 0))::DOUBLE AS win_pct_diff,
       (coalesce(a.ppg, 0) - coalesce(b.ppg, 0))::DOUBLE AS ppg_diff,
       (coalesce(a.opp_ppg, 0) - coalesce(b.opp_ppg, 0))::DOUBLE AS opp_ppg_diff,
       (coalesce(a.margin_pg, 0) - coalesce(b.margin_pg, 0))::DOUBLE AS margin_pg_diff,
       (coalesce(a.sos, 0) - coalesce(b.sos, 0))::DOUBLE AS sos_diff,
       (coalesce(a.off_eff, 0) - coalesce(b.off_eff, 0))::DOUBLE AS off_eff_diff,
       (coalesce(a.def_eff, 0) - coalesce(b.def_eff, 0))::DOUBLE AS def_eff_diff,
       (coalesce(a.adj_off_eff, 0) - coalesce(b.adj_off_eff, 0))::DOUBLE AS adj_off_eff_diff,
       (coalesce(a.adj_def_eff, 0) - coalesce(b.adj_def_eff, 0))::DOUBLE AS adj_def_eff_diff,
       (coalesce(a.eff_margin, 0) - coalesce(b.eff_margin, 0))::DOUBLE AS eff_margin_diff,
       (coalesce(a.appearances, 0) - coalesce(b.appearances, 0))::DOUBLE AS appearances_diff,
       (coalesce(a.tourney_wins, 0) - coalesce(b.tourney_wins, 0))::DOUBLE AS tourney_wins_diff,
       (coalesce(a.semifinals, 0) - coalesce(b.semifinals, 0))::DOUBLE AS semifinals_diff,
       (coalesce(a.titles, 0) - coalesce(b.titles, 0))::DOUBLE AS titles_diff
FROM tourney_games g
LEFT JOIN known a ON a.season = g.season AND a.team_id = team1_id
LEFT JOIN known b ON b.season = g.season AND b.team_id = team2_id
