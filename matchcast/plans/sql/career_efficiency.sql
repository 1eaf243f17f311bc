-- uses: career_sides, career_record
WITH schedules AS (
    SELECT m.team_id, avg(r.win_pct) AS opponents_win_pct
    FROM (SELECT DISTINCT team_id, opponent_id FROM career_sides) m
    JOIN career_record r ON r.team_id = m.opponent_id
    WHERE m.opponent_id IN (SELECT team_id FROM teams)
    GROUP BY m.team_id
)
SELECT team_id, coalesce(opponents_win_pct, 0) AS sos,
       coalesce(ppg, 0) * 100 / 70 AS off_eff, coalesce(opp_ppg, 0) * 100 / 70 AS def_eff,
       off_eff * (1 + sos / 100) AS adj_off_eff, def_eff / (1 + sos / 100) AS adj_def_eff,
       adj_off_eff - adj_def_eff AS eff_margin
FROM teams
LEFT JOIN career_record USING (team_id)
LEFT JOIN schedules USING (team_id)
