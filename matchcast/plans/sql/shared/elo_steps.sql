-- One step per game, carrying the list of all ratings of its league and season.
-- uses: numbered_games, game_sides
WITH RECURSIVE places AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, season ORDER BY team_id) AS place
    FROM (SELECT DISTINCT league_id, season, team_id FROM game_sides)
), games AS MATERIALIZED (
    SELECT g.*, w.place AS w_place, l.place AS l_place
    FROM numbered_games g
    JOIN places w ON w.league_id = g.league_id AND w.season = g.season AND w.team_id = g.w_team_id
    JOIN places l ON l.league_id = g.league_id AND l.season = g.season AND l.team_id = g.l_team_id
), steps AS (
    SELECT league_id, season, 0::BIGINT AS game_no, 0::DOUBLE AS w_elo, 0::DOUBLE AS l_elo,
           0::DOUBLE AS expected, 0::DOUBLE AS elo_change, list(1500::DOUBLE) AS ratings
    FROM places
    GROUP BY league_id, season
    UNION ALL
    SELECT league_id, season, game_no, winner, loser, chance, moved, list_transform(
        ratings, lambda rating, place: rating + CASE place WHEN w_place THEN moved WHEN l_place THEN -moved ELSE 0 END
    )
    FROM (
        SELECT g.*, ratings, ratings[w_place] AS winner, ratings[l_place] AS loser,
               1 / (1 + pow(10, -(winner - loser) / 400)) AS chance,
               (20 + 10 * day_num / 132) * least(1.5, ln(abs(w_score - l_score) + 1))
                   * 2.2 / (2.2 + (winner - loser) / 1000) * (1 - chance) AS moved
        FROM steps s
        JOIN games g ON g.league_id = s.league_id AND g.season = s.season AND g.game_no = s.game_no + 1
    )
)
SELECT * EXCLUDE (ratings) FROM steps WHERE game_no > 0
