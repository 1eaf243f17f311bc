-- uses: advanced_matchups
SELECT * FROM advanced_matchups WHERE game_id IS NOT NULL
