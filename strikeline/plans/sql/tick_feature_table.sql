WITH series AS (SELECT * FROM (${ticks_to_bars}) WHERE CAST(ts AS TIME) BETWEEN '09:15' AND '15:30')
SELECT * FROM (${series_features})
