-- The pairs of the complete deliveries, with all that their forecasts hold apart from the models' chances.
-- uses: combine_results, combine_teams
WITH complete AS (
    SELECT drop_id
    FROM raw_lines
    WHERE regexp_full_match(file_name, '[MW]((RegularSeason|Tourney)CompactResults|TourneySeeds|Teams)\.csv')
    GROUP BY drop_id
    HAVING count(DISTINCT file_name) = 8
), games AS (
    SELECT * REPLACE (left(file_name, 1) AS gender) FROM combine_results WHERE w_score + l_score IS NOT NULL
), regular AS (
    SELECT * FROM games WHERE family = 'RegularSeasonCompactResults'
), listed AS (
    SELECT DISTINCT drop_id, left(file_name, 1) AS gender, team_id FROM combine_teams SEMI JOIN complete USING (drop_id)
), examples AS (
    SELECT *
    FROM games g
    SEMI JOIN regular USING (drop_id, gender, season)
    SEMI JOIN listed w ON (w.drop_id, w.gender, w.team_id) = (g.drop_id, g.gender, g.w_team_id)
    SEMI JOIN listed l ON (l.drop_id, l.gender, l.team_id) = (g.drop_id, g.gender, g.l_team_id)
    WHERE g.family = 'TourneyCompactResults'
), latest_sides AS (
    SELECT drop_id, gender, unnest([w_team_id, l_team_id]) AS team_id,
           unnest([w_score - l_score, l_score - w_score]) AS margin
    FROM (SELECT * FROM regular QUALIFY season = max(season) OVER (PARTITION BY drop_id, gender))
), margins AS (
    SELECT drop_id, gender, team_id, coalesce(avg(margin), 0) AS margin
    FROM listed
    LEFT JOIN latest_sides USING (drop_id, gender, team_id)
    GROUP BY ALL
)
SELECT drop_id, gender, a.team_id AS team1_id, b.team_id AS team2_id,
       (SELECT count(*) FROM examples) AS train_rows, a.margin - b.margin AS margin_lead
FROM margins a
JOIN margins b USING (drop_id, gender)
WHERE a.team_id < b.team_id
