WITH pieces AS (
    SELECT DISTINCT league_id, season, team_id, seed_code, regexp_extract(seed_code, '[0-9]+') AS first_run,
           lower(regexp_extract(seed_code, '[0-9]+(.?)', 1)) AS suffix,
           regexp_replace(seed_code, '[^0-9]', '', 'g') AS digits
    FROM tourney_seeds
)
SELECT league_id, season, team_id, seed_code,
       coalesce(try_cast(first_run AS DOUBLE) - CASE suffix WHEN 'a' THEN 0.25 WHEN 'b' THEN 0.5 ELSE 0 END, 16)
           AS seed_value,
       CASE WHEN length(digits) BETWEEN 1 AND 9 THEN digits::INT ELSE 16 END AS seed_line
FROM pieces
