-- uses: stream_elo
SELECT * EXCLUDE (last_day_num) FROM stream_elo
