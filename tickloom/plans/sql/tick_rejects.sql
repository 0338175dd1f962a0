-- uses: checked_ticks
SELECT msg_partition, msg_offset, broker_time, count(*) AS deliveries, reason
FROM checked_ticks
WHERE reason IS NOT NULL
GROUP BY ALL
