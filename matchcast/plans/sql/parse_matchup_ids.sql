SELECT *, CASE
           WHEN matchup_id IS NULL THEN 'missing'
           WHEN regexp_full_match(matchup_id, '[0-9]{1,9}_[0-9]{1,18}_[0-9]{1,18}') THEN 'ok'
           WHEN len(string_split(matchup_id, '_')) <> 3 THEN 'field_count'
           ELSE 'not_a_number'
       END AS status,
       CASE WHEN status = 'ok' THEN split_part(matchup_id, '_', 1)::INT END AS season,
       CASE WHEN status = 'ok' THEN split_part(matchup_id, '_', 2)::BIGINT END AS team1_id,
       CASE WHEN status = 'ok' THEN split_part(matchup_id, '_', 3)::BIGINT END AS team2_id
FROM submissions
