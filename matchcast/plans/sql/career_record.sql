-- uses: career_sides
SELECT team_id, count(*) AS games, count(*) FILTER (own > other) AS wins, count(*) FILTER (own <= other) AS losses,
       sum(own)::BIGINT AS points_for, sum(other)::BIGINT AS points_against,
       wins / games AS win_pct, avg(own) AS ppg, avg(other) AS opp_ppg, ppg - opp_ppg AS margin_pg
FROM career_sides
GROUP BY team_id
