WITH prints AS (${valid_ticks})
${print_bars}
