-- uses: game_sides
SELECT league_id, season, team_id, count(*) AS games, sum(win)::BIGINT AS wins, sum(1 - win)::BIGINT AS losses,
       sum(points_for)::BIGINT AS points_for, sum(points_against)::BIGINT AS points_against,
       sum(margin)::BIGINT AS margin_total, avg(win) AS win_pct, avg(points_for) AS ppg,
       avg(points_against) AS opp_ppg, avg(margin) AS margin_pg, stddev_pop(margin) AS margin_std
FROM game_sides
GROUP BY league_id, season, team_id
