-- uses: game_sides
SELECT * EXCLUDE (game_no) FROM game_sides
