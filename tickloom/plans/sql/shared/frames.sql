SELECT frame_id, received_at AT TIME ZONE 'UTC' AS received_at,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN json(payload) END AS frame
FROM trade_frames
