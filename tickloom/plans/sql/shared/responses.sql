SELECT response_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN json(payload) END AS response
FROM visa_responses
