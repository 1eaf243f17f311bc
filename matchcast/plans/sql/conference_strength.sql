-- uses: game_sides
WITH members AS (
    SELECT DISTINCT * FROM team_conferences WHERE conf_abbrev IS NOT NULL
), sides AS (
    SELECT s.*, own.conf_abbrev, own.conf_abbrev <> other.conf_abbrev AS is_cross
    FROM game_sides s
    JOIN members own ON own.league_id = s.league_id AND own.season = s.season AND own.team_id = s.team_id
    JOIN members other ON other.league_id = s.league_id AND other.season = s.season AND other.team_id = s.opponent_id
), records AS (
    SELECT league_id, conf_abbrev, count(*) AS games, count(*) FILTER (is_cross) AS cross_games,
           count(*) FILTER (is_cross AND win = 1) AS cross_wins,
           coalesce(avg(win) FILTER (is_cross), 0.5) AS win_pct,
           coalesce(avg(margin) FILTER (is_cross), 0) AS mean_margin,
           0.7 * (win_pct - 0.5) / 0.15 + 0.3 * mean_margin / 5 AS raw_rating
    FROM sides
    GROUP BY league_id, conf_abbrev
)
SELECT *, CASE
    WHEN min(raw_rating) OVER league = max(raw_rating) OVER league THEN raw_rating
    ELSE (raw_rating - min(raw_rating) OVER league) / (max(raw_rating) OVER league - min(raw_rating) OVER league)
END AS rating
FROM records
WINDOW league AS (PARTITION BY league_id)
