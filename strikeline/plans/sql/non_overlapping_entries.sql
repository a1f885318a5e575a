WITH RECURSIVE calls AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (PARTITION BY desk_id, symbol ORDER BY ts, score_id) AS n,
        count(*) OVER (PARTITION BY desk_id, symbol) AS n_calls
    FROM (${direction_calls})
),
walk AS (
    SELECT desk_id, symbol, n, ts AS held_since, true AS taken FROM calls WHERE n = 1
    UNION ALL
    SELECT
        calls.desk_id, calls.symbol, calls.n,
        CASE WHEN ts >= held_since + INTERVAL 15 MINUTE THEN ts ELSE held_since END,
        ts >= held_since + INTERVAL 15 MINUTE
    FROM walk JOIN calls ON calls.desk_id = walk.desk_id AND calls.symbol = walk.symbol AND calls.n = walk.n + 1
)
SELECT
    score_id, desk_id, symbol, ts, direction, row_number() OVER w AS entry_no,
    coalesce(lead(n) OVER w, n_calls + 1) - n - 1 AS n_skipped
FROM calls JOIN walk USING (desk_id, symbol, n)
WHERE taken
WINDOW w AS (PARTITION BY desk_id, symbol ORDER BY n)
