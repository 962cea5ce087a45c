WITH distinct_responses AS (
    SELECT DISTINCT request_seq, symbol, http_status, body FROM quote_responses
),
parsed AS (
    SELECT *,
        CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS top_keys
    FROM distinct_responses
),
classified AS (
    SELECT request_seq, symbol, http_status,
        CASE WHEN http_status <> 200 THEN 'http'
             WHEN top_keys IS NULL THEN 'invalid_json'
             WHEN list_contains(top_keys, 'Error Message') THEN 'error_message'
             WHEN list_contains(top_keys, 'Information') THEN 'information'
             WHEN coalesce(json_type(body, '$."Time Series (Daily)"'), '') <> 'OBJECT'
                  OR len(json_keys(body, '$."Time Series (Daily)"')) = 0 THEN 'no_series'
        END AS error_kind,
        body
    FROM parsed
)
SELECT request_seq, symbol, http_status, error_kind,
    CASE error_kind
        WHEN 'http' THEN 'HTTP error ' || CAST(http_status AS VARCHAR)
        WHEN 'error_message' THEN body ->> '$."Error Message"'
        WHEN 'information' THEN body ->> '$."Information"'
        WHEN 'invalid_json' THEN CASE WHEN body IS NULL THEN 'empty body' ELSE 'body is not a JSON object' END
        WHEN 'no_series' THEN 'no ''Time Series (Daily)'' entries in the body'
    END AS error
FROM classified
