-- uses: pair_chances
WITH binned AS (
    SELECT *, min(p) OVER team AS low, max(p) OVER team AS high,
           CASE WHEN low = high THEN 5 ELSE least(9, floor(10 * (p - low) / (high - low))) END AS bin
    FROM pair_chances
    WINDOW team AS (PARTITION BY team_id)
), listed AS (
    SELECT team_id, league_id, list(opponent_id ORDER BY p, opponent_id) AS opponent_ids,
           list(p ORDER BY p, opponent_id) AS win_probs, avg(p) AS mean_win_prob, list(bin) AS bins
    FROM binned
    GROUP BY team_id, league_id
)
SELECT * EXCLUDE (bins), list_transform(range(10), lambda n: len(list_filter(bins, lambda bin: bin = n))) AS histogram
FROM listed
