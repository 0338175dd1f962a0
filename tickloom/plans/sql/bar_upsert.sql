-- uses: bar_lines, served
SELECT ts, symbol, bar[1] AS volume, bar[3] AS open_px, bar[4] AS high_px, bar[5] AS low_px, bar[2] AS close_px,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN offered IS NULL THEN 'kept'
            WHEN offered = stored THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (
    SELECT *, coalesce(offered, stored) AS bar
    FROM (
        SELECT symbol, ts, max([volume, close_px, open_px, high_px, low_px]) AS offered
        FROM bar_lines WHERE reason IS NULL GROUP BY ALL
    )
    FULL JOIN (SELECT symbol, ts, max([volume, close_px, open_px, high_px, low_px]) AS stored FROM served GROUP BY ALL)
    USING (symbol, ts)
)
