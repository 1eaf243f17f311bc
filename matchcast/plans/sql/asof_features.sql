-- uses: tourney_games, game_sides
WITH members AS (
    SELECT DISTINCT * FROM team_conferences WHERE conf_abbrev IS NOT NULL
), meetings AS (
    SELECT game_id, count(*) AS games, avg(win) AS win_pct, avg(margin) AS margin,
           max(s.day_num) AS last_day, first(win ORDER BY s.day_num DESC, s.season DESC, win) AS last_win
    FROM tourney_games g
    JOIN game_sides s ON s.team_id = team1_id AND s.opponent_id = team2_id
    WHERE s.season < g.season OR (s.season = g.season AND s.day_num < g.day_num)
    GROUP BY game_id
), sides AS (
    SELECT s.*, own.conf_abbrev, own.conf_abbrev <> other.conf_abbrev AS is_cross
    FROM game_sides s
    JOIN members own ON own.league_id = s.league_id AND own.season = s.season AND own.team_id = s.team_id
    JOIN members other ON other.league_id = s.league_id AND other.season = s.season AND other.team_id = s.opponent_id
), records AS (
    SELECT d.*, conf_abbrev,
           0.7 * (coalesce(avg(win) FILTER (is_cross), 0.5) - 0.5) / 0.15
               + 0.3 * coalesce(avg(margin) FILTER (is_cross), 0) / 5 AS raw_rating
    FROM (SELECT DISTINCT league_id, season, day_num FROM tourney_games) d
    JOIN sides s ON s.league_id = d.league_id
    WHERE s.season < d.season OR (s.season = d.season AND s.day_num < d.day_num)
    GROUP BY ALL
), ratings AS (
    SELECT *, min(raw_rating) OVER peers AS weakest, max(raw_rating) OVER peers AS strongest,
           CASE WHEN weakest = strongest THEN raw_rating ELSE (raw_rating - weakest) / (strongest - weakest) END AS rating
    FROM records
    WINDOW peers AS (PARTITION BY league_id, season, day_num)
), entrants AS (
    SELECT game_id, team_id, conf_abbrev, coalesce(rating, 0.5) AS strength
    FROM (SELECT DISTINCT game_id, league_id, season, day_num, unnest([team1_id, team2_id]) AS team_id FROM tourney_games)
    LEFT JOIN members USING (league_id, season, team_id)
    LEFT JOIN ratings USING (league_id, season, day_num, conf_abbrev)
)
SELECT g.game_id, league_id, season, team1_id, team2_id, label,
       coalesce(games, 0) AS h2h_games, coalesce(win_pct, 0.5) AS h2h_win_pct, coalesce(margin, 0) AS h2h_margin,
       coalesce(132 - last_day, 999) AS h2h_day_gap, coalesce(2 * last_win - 1, 0) AS h2h_last_winner,
       (a.conf_abbrev IS NOT DISTINCT FROM b.conf_abbrev)::INT AS same_conference,
       a.strength AS team1_conf_strength, b.strength AS team2_conf_strength,
       a.strength - b.strength AS conf_strength_diff
FROM tourney_games g
LEFT JOIN meetings m ON m.game_id = g.game_id
JOIN entrants a ON a.game_id = g.game_id AND a.team_id = team1_id
JOIN entrants b ON b.game_id = g.game_id AND b.team_id = team2_id
