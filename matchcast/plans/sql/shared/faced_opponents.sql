-- Each side with its opponent's win rate before the game, and its distance from the season's end.
-- uses: game_sides
WITH rates AS (
    SELECT *, coalesce(avg(win) OVER (
        PARTITION BY league_id, season, team_id ORDER BY game_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0.5) AS rate
    FROM game_sides
)
SELECT own.*, other.rate AS strength,
       row_number() OVER (PARTITION BY own.league_id, own.season, own.team_id ORDER BY own.game_no DESC) AS recency
FROM game_sides own
JOIN rates other
  ON other.league_id = own.league_id AND other.season = own.season
 AND other.game_no = own.game_no AND other.win <> own.win
