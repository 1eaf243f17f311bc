-- The upload that counts for each matchup id.
SELECT matchup_id, pred
FROM submissions
WHERE pred BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY matchup_id ORDER BY uploaded_at DESC, pred DESC) = 1
