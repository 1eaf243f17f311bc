-- uses: tourney_sides, parse_seeds
SELECT least(coalesce(a.seed_line, 16), 16) AS seed_line, least(coalesce(b.seed_line, 16), 16) AS opponent_line,
       count(*) AS games, sum(win)::BIGINT AS wins, avg(win) AS win_rate
FROM tourney_sides g
LEFT JOIN parse_seeds a ON a.league_id = g.league_id AND a.season = g.season AND a.team_id = g.team_id
LEFT JOIN parse_seeds b ON b.league_id = g.league_id AND b.season = g.season AND b.team_id = g.opponent_id
GROUP BY 1, 2
