WITH series AS (${bar_history_upsert})
SELECT * FROM (${series_features})
