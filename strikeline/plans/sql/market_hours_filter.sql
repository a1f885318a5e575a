SELECT seq, symbol, ts, price, size FROM ticks WHERE strftime(ts, '%H:%M') BETWEEN '09:15' AND '15:30'
