-- uses: seed_matchups
WITH segments AS (
    SELECT *, unnest(['all', CASE WHEN is_men = 1 THEN 'men' ELSE 'women' END]) AS segment,
           CASE WHEN season IN (2023, 2024) THEN 'test' ELSE 'train' END AS split
    FROM seed_matchups
), scalers AS (
    SELECT segment,
           avg(is_men) AS m0, coalesce(nullif(stddev_pop(is_men), 0), 1) AS s0,
           avg(team1_seed) AS m1, coalesce(nullif(stddev_pop(team1_seed), 0), 1) AS s1,
           avg(team2_seed) AS m2, coalesce(nullif(stddev_pop(team2_seed), 0), 1) AS s2,
           avg(seed_diff) AS m3, coalesce(nullif(stddev_pop(seed_diff), 0), 1) AS s3
    FROM segments
    WHERE split = 'train'
    GROUP BY segment
)
SELECT segment, game_id, split, label, CASE WHEN segment = 'all' THEN (is_men - m0) / s0 END AS z_is_men,
       (team1_seed - m1) / s1 AS z_team1_seed, (team2_seed - m2) / s2 AS z_team2_seed,
       (seed_diff - m3) / s3 AS z_seed_diff
FROM segments
LEFT JOIN scalers USING (segment)
