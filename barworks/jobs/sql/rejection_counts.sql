WITH {{payload_entries}}
SELECT reason, count(*) AS entries, count(DISTINCT request_seq) AS requests
FROM payload_entries WHERE reason IS NOT NULL AND reason <> 'superseded'
GROUP BY reason
