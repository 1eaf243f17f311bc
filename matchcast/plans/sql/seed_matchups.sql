-- uses: tourney_games, parse_seeds
SELECT game_id, g.league_id, g.season, team1_id, team2_id, label, is_men, coalesce(a.seed_value, 8) AS team1_seed,
       coalesce(b.seed_value, 8) AS team2_seed, team1_seed - team2_seed AS seed_diff
FROM tourney_games g
LEFT JOIN parse_seeds a ON a.league_id = g.league_id AND a.season = g.season AND a.team_id = team1_id
LEFT JOIN parse_seeds b ON b.league_id = g.league_id AND b.season = g.season AND b.team_id = team2_id
