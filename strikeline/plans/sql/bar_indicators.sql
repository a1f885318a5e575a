WITH series AS (${valid_bars})
SELECT * FROM (${series_indicators})
