SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^\t-\r\x{1c}-\x{1f}\x{85}\pZ]+')) AS word FROM documents)
GROUP BY word
