-- uses: tourney_sides
SELECT team_id, count(DISTINCT season) AS appearances, sum(win)::BIGINT AS tourney_wins,
       count(DISTINCT season) FILTER (round_num >= 5) AS semifinals,
       count(*) FILTER (win = 1 AND round_num = 6) AS titles
FROM tourney_sides
GROUP BY team_id
