SELECT a.league_id, a.gender, a.team_id AS team1_id, b.team_id AS team2_id,
       concat('2025_', a.team_id, '_', b.team_id) AS matchup_id, 0.5::DOUBLE AS pred
FROM teams a
JOIN teams b ON b.league_id = a.league_id AND b.gender = a.gender AND a.team_id < b.team_id
