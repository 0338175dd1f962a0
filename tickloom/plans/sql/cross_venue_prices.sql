-- uses: all_ticks
WITH quotes AS (
    SELECT symbol[strpos(symbol, ':') + 1:] AS instrument, split_part(symbol, ':', 1) AS venue,
           date_trunc('minute', trade_time) AS ts, last(last_px ORDER BY trade_time, msg_offset, last_px) AS price
    FROM all_ticks
    WHERE last_px > 0 AND contains(symbol, ':')
    GROUP BY ALL
), fresh AS (
    SELECT minutes.instrument, minutes.ts, venue, last(price ORDER BY quotes.ts) AS price
    FROM (SELECT DISTINCT instrument, ts FROM quotes) minutes
    JOIN quotes ON quotes.instrument = minutes.instrument
               AND quotes.ts BETWEEN minutes.ts - INTERVAL 4 MINUTE AND minutes.ts
    GROUP BY ALL
)
SELECT instrument, ts, count(*)::INT AS venues, first(venue ORDER BY price, venue) AS low_venue, min(price) AS low_px,
       first(venue ORDER BY price DESC, venue) AS high_venue, max(price) AS high_px,
       max(price) / min(price) AS price_ratio
FROM fresh
GROUP BY instrument, ts
HAVING venues >= 2
