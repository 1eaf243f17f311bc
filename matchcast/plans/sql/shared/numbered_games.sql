-- Regular-season results, numbered in the order in which they count.
SELECT *, row_number() OVER (
    PARTITION BY league_id, season ORDER BY day_num, w_team_id, l_team_id, w_score, l_score
) AS game_no
FROM regular_results
