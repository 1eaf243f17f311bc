-- uses: merge_result_updates, season_record
WITH sides AS (
    SELECT league_id, season, w_team_id AS team_id, 1 AS win, w_score AS own, l_score AS other FROM merge_result_updates
    UNION ALL
    SELECT league_id, season, l_team_id, 0, l_score, w_score FROM merge_result_updates
), totals AS (
    SELECT league_id, season, team_id, count(*) AS games, sum(win)::BIGINT AS wins,
           sum(own)::BIGINT AS points_for, sum(other)::BIGINT AS points_against, avg(win) AS win_pct
    FROM sides
    GROUP BY ALL
)
SELECT t.*, b.games IS NULL OR t.games <> b.games OR t.wins <> b.wins
            OR t.points_for <> b.points_for OR t.points_against <> b.points_against AS changed
FROM totals t
LEFT JOIN season_record b USING (league_id, season, team_id)
