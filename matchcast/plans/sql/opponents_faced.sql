-- uses: faced_opponents
SELECT league_id, season, team_id, day_num, opponent_id, win, margin, strength FROM faced_opponents
