-- uses: game_sides
SELECT league_id, season, team_id,
       count(*) FILTER (venue = 'H') AS home_games, count(*) FILTER (venue = 'H' AND win = 1) AS home_wins,
       count(*) FILTER (venue = 'A') AS away_games, count(*) FILTER (venue = 'A' AND win = 1) AS away_wins,
       count(*) FILTER (venue = 'N') AS neutral_games, count(*) FILTER (venue = 'N' AND win = 1) AS neutral_wins,
       home_wins / greatest(1, home_games) AS home_win_pct,
       away_wins / greatest(1, away_games) AS away_win_pct,
       neutral_wins / greatest(1, neutral_games) AS neutral_win_pct
FROM game_sides
GROUP BY league_id, season, team_id
