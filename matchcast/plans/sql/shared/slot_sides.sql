-- Both sides of every slot, with the feeding slot or else the team.
WITH sides AS (
    SELECT league_id, season, slot_code, 'strong' AS side, strong_seed AS code FROM tourney_slots
    UNION ALL
    SELECT league_id, season, slot_code, 'weak', weak_seed FROM tourney_slots
)
SELECT s.league_id, s.season, s.slot_code, s.side, f.slot_code AS feeder,
       CASE WHEN f.slot_code IS NULL THEN (
           SELECT min(team_id) FROM tourney_seeds t
           WHERE t.league_id = s.league_id AND t.season = s.season AND t.seed_code = s.code
       ) END AS team_id
FROM sides s
LEFT JOIN tourney_slots f ON f.league_id = s.league_id AND f.season = s.season AND f.slot_code = s.code
