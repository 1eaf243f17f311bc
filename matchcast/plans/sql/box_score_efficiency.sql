WITH complete AS (
    SELECT *, w_fga + 0.44 * w_fta + w_to - w_or AS w_possessions, l_fga + 0.44 * l_fta + l_to - l_or AS l_possessions
    FROM box_scores
    WHERE COLUMNS('^[wl]_(fgm|fga|fgm3|fga3|ftm|fta|or|dr|ast|to|stl|blk|pf)$') IS NOT NULL
), sides AS (
    SELECT league_id, season, w_team_id AS team_id, w_score AS own_score, l_score AS other_score,
           w_possessions AS own, l_possessions AS other, w_fgm AS fgm, w_fgm3 AS fgm3, w_fga AS fga,
           w_or AS oreb, w_dr AS dreb, w_ast AS ast, w_to AS lost, w_stl AS stl, w_blk AS blk
    FROM complete
    UNION ALL
    SELECT league_id, season, l_team_id, l_score, w_score, l_possessions, w_possessions, l_fgm, l_fgm3, l_fga,
           l_or, l_dr, l_ast, l_to, l_stl, l_blk
    FROM complete
)
SELECT league_id, season, team_id, count(*) AS games, sum(own)::DOUBLE / count(*) AS tempo,
       CASE WHEN sum(own) > 0 THEN 100 * sum(own_score) / sum(own)::DOUBLE END AS off_eff,
       CASE WHEN sum(other) > 0 THEN 100 * sum(other_score) / sum(other)::DOUBLE END AS def_eff,
       CASE WHEN sum(fga) > 0 THEN (sum(fgm) + 0.5 * sum(fgm3))::DOUBLE / sum(fga) END AS efg_pct,
       sum(oreb)::BIGINT AS off_rebounds, sum(dreb)::BIGINT AS def_rebounds, sum(ast)::BIGINT AS assists,
       sum(lost)::BIGINT AS turnovers, sum(stl)::BIGINT AS steals, sum(blk)::BIGINT AS blocks
FROM sides
GROUP BY league_id, season, team_id
