-- uses: game_sides
WITH distinct_games AS (
    SELECT league_id, season, team_id, day_num, opponent_id, win, points_for, points_against,
           max(reported_at) AS reported_at
    FROM game_sides
    JOIN (SELECT league_id, season, game_no, reported_at FROM numbered_games) USING (league_id, season, game_no)
    GROUP BY ALL
)
SELECT league_id, season, team_id, count(*) AS games, sum(win)::BIGINT AS wins, sum(1 - win)::BIGINT AS losses,
       sum(points_for)::BIGINT AS points_for, sum(points_against)::BIGINT AS points_against,
       avg(win) AS win_pct, max(reported_at) AS last_reported_at
FROM distinct_games
GROUP BY league_id, season, team_id
