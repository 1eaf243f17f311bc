-- uses: split_lines
SELECT drop_id, file_name, line_no, gender, numbers['TeamID']::BIGINT AS team_id, texts['TeamName'] AS team_name,
       numbers['FirstD1Season'] AS first_season, numbers['LastD1Season'] AS last_season
FROM split_lines
WHERE family = 'Teams' AND team_id IS NOT NULL
