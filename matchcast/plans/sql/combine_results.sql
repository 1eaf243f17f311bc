-- uses: split_lines
WITH lowered AS (
    SELECT *, list_transform(map_keys(texts), lambda header: lower(header)) AS headers,
           map(headers, map_values(numbers)) AS counts, map(headers, map_values(texts)) AS words
    FROM split_lines
)
SELECT drop_id, file_name, line_no, family, gender, numbers['Season'] AS season, counts['daynum'] AS day_num,
       numbers['WTeamID']::BIGINT AS w_team_id, counts['wscore'] AS w_score,
       numbers['LTeamID']::BIGINT AS l_team_id, counts['lscore'] AS l_score,
       words['wloc'] AS w_loc, counts['numot'] AS num_ot,
       counts['wfgm'] AS w_fgm, counts['wfga'] AS w_fga, counts['wfgm3'] AS w_fgm3, counts['wfga3'] AS w_fga3,
       counts['wftm'] AS w_ftm, counts['wfta'] AS w_fta, counts['wor'] AS w_or, counts['wdr'] AS w_dr,
       counts['wast'] AS w_ast, counts['wto'] AS w_to, counts['wstl'] AS w_stl, counts['wblk'] AS w_blk,
       counts['wpf'] AS w_pf, counts['lfgm'] AS l_fgm, counts['lfga'] AS l_fga, counts['lfgm3'] AS l_fgm3,
       counts['lfga3'] AS l_fga3, counts['lftm'] AS l_ftm, counts['lfta'] AS l_fta, counts['lor'] AS l_or,
       counts['ldr'] AS l_dr, counts['last'] AS l_ast, counts['lto'] AS l_to, counts['lstl'] AS l_stl,
       counts['lblk'] AS l_blk, counts['lpf'] AS l_pf
FROM lowered
WHERE regexp_full_match(family, '(RegularSeason|Tourney)(Compact|Detailed)Results')
  AND season IS NOT NULL AND w_team_id IS NOT NULL AND l_team_id IS NOT NULL
