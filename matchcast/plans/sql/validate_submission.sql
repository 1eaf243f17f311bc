-- uses: submission_template
WITH pairs AS (
    SELECT league_id, gender, count(s.uploaded_at) AS lines, count(*) FILTER (s.pred BETWEEN 0 AND 1) AS valid_lines
    FROM submission_template
    LEFT JOIN submissions s USING (matchup_id)
    GROUP BY league_id, gender, matchup_id
)
SELECT league_id, gender, count(lines) AS required_pairs, count(*) FILTER (valid_lines > 0) AS covered_pairs,
       count(*) FILTER (lines > 0 AND valid_lines = 0) AS invalid_pairs, count(*) FILTER (lines = 0) AS missing_pairs,
       count(*) FILTER (lines > 1) AS repeated_pairs, covered_pairs = required_pairs AS complete
FROM (SELECT DISTINCT league_id, gender FROM teams)
LEFT JOIN pairs USING (league_id, gender)
GROUP BY league_id, gender
