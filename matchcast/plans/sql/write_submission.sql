-- uses: submission_template, current_forecasts
SELECT gender, matchup_id, coalesce(f.pred, 0.5) AS pred
FROM submission_template
LEFT JOIN current_forecasts f USING (matchup_id)
