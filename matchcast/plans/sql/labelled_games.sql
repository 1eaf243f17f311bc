-- uses: tourney_games
SELECT game_id, league_id, season, team1_id, team2_id, label, is_men FROM tourney_games
