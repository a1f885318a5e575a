WITH prints AS (
    SELECT * FROM (${valid_ticks}) WHERE received_at <= time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 15 MINUTE
)
${print_bars}
