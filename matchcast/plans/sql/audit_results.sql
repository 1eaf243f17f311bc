WITH reports AS (
    SELECT r.*, (day_num, least(w_team_id, l_team_id), greatest(w_team_id, l_team_id)) AS game_key,
           (w_team_id, w_score, l_score) AS outcome, w.team_id IS NULL OR l.team_id IS NULL AS unlisted
    FROM regular_results r
    LEFT JOIN teams w ON w.league_id = r.league_id AND w.team_id = w_team_id
    LEFT JOIN teams l ON l.league_id = r.league_id AND l.team_id = l_team_id
), compared AS (
    SELECT *, count(DISTINCT outcome) OVER (PARTITION BY league_id, season, game_key) AS outcomes FROM reports
)
SELECT league_id, season, count(*) AS row_count, count(DISTINCT game_key) AS game_keys,
       count(*) - count(DISTINCT (game_key, outcome)) AS repeated_rows,
       count(DISTINCT game_key) FILTER (outcomes > 1) AS conflicting_keys,
       count(*) FILTER (w_score <= l_score) AS bad_scores,
       count(*) FILTER (w_loc IS NULL OR w_loc NOT IN ('H', 'A', 'N')) AS bad_venues,
       count(*) FILTER (day_num NOT BETWEEN 0 AND 132) AS bad_days,
       count(*) FILTER (unlisted) AS unlisted_rows
FROM compared
GROUP BY league_id, season
