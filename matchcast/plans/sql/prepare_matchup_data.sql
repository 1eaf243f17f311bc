-- uses: split_lines, combine_results
WITH seeds AS (
    SELECT drop_id, gender, numbers['Season'] AS season, numbers['TeamID'] AS team_id, coalesce(
        try_cast(regexp_extract(texts['Seed'], '[0-9]+') AS DOUBLE)
            - CASE lower(regexp_extract(texts['Seed'], '[0-9]+(.?)', 1)) WHEN 'a' THEN 0.25 WHEN 'b' THEN 0.5 ELSE 0 END,
        16
    ) AS seed
    FROM split_lines
    WHERE family = 'TourneySeeds' AND season IS NOT NULL AND team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY drop_id, gender, season, team_id ORDER BY file_name DESC, line_no DESC) = 1
), games AS (
    SELECT *, least(w_team_id, l_team_id) AS team1_id, greatest(w_team_id, l_team_id) AS team2_id
    FROM combine_results
    WHERE family = 'TourneyCompactResults'
)
SELECT g.drop_id, file_name, line_no, g.season, (g.gender IS NOT DISTINCT FROM 'M')::INT AS is_men, team1_id, team2_id,
       coalesce(a.seed, 8) AS team1_seed, coalesce(b.seed, 8) AS team2_seed, team1_seed - team2_seed AS seed_diff,
       (team1_id = w_team_id)::INT AS label
FROM games g
LEFT JOIN seeds a
  ON a.drop_id = g.drop_id AND a.gender IS NOT DISTINCT FROM g.gender AND a.season = g.season AND a.team_id = team1_id
LEFT JOIN seeds b
  ON b.drop_id = g.drop_id AND b.gender IS NOT DISTINCT FROM g.gender AND b.season = g.season AND b.team_id = team2_id
