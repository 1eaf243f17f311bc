-- uses: pair_chances
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, gender ORDER BY team_name NULLS LAST, team_id)::INT AS number
    FROM teams
)
SELECT a.league_id, a.team_id AS row_team_id, b.team_id AS col_team_id, a.number AS row_no, b.number AS col_no,
       coalesce(p, 0) AS win_prob
FROM numbered a
JOIN numbered b ON b.league_id = a.league_id AND b.gender = a.gender
LEFT JOIN pair_chances c ON c.team_id = a.team_id AND c.opponent_id = b.team_id
