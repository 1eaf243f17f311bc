-- uses: faced_opponents
SELECT league_id, season, team_id, count(*) AS games, avg(strength) AS sos,
       100 * sum(points_for) / (35 * games) AS off_eff, 100 * sum(points_against) / (35 * games) AS def_eff,
       off_eff - def_eff AS net_eff, off_eff * sos / 0.5 AS adj_off_eff,
       def_eff / nullif(sos / 0.5, 0) AS adj_def_eff, adj_off_eff - adj_def_eff AS adj_net_eff
FROM faced_opponents
GROUP BY league_id, season, team_id
