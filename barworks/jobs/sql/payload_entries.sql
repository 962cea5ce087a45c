-- Verdict of every distinct saved response, then every series entry of the usable ones.
distinct_responses AS (
    SELECT DISTINCT request_seq, symbol, http_status, body FROM quote_responses
),
response_verdicts AS (
    SELECT request_seq, symbol, http_status, body,
        CASE WHEN http_status <> 200 THEN 'http'
             WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
             WHEN list_contains(json_keys(body), 'Error Message') THEN 'error_message'
             WHEN list_contains(json_keys(body), 'Information') THEN 'information'
             WHEN coalesce(json_type(body, '$."Time Series (Daily)"'), '') <> 'OBJECT'
                  OR len(json_keys(body, '$."Time Series (Daily)"')) = 0 THEN 'no_series'
        END AS error_kind
    FROM distinct_responses
),
raw_entries AS (
    SELECT r.request_seq, r.symbol, e.key AS date_key, e.id AS member_id,
        e.value ->> '$."1. open"' AS open,
        e.value ->> '$."2. high"' AS high,
        e.value ->> '$."3. low"' AS low,
        e.value ->> '$."4. close"' AS close,
        e.value ->> '$."5. volume"' AS volume
    FROM response_verdicts r, json_each(r.body, '$."Time Series (Daily)"') e
    WHERE r.error_kind IS NULL
),
numbered_entries AS (
    SELECT *,
        CAST(row_number() OVER (PARTITION BY request_seq ORDER BY member_id) - 1 AS INTEGER) AS pos
    FROM raw_entries
),
typed_entries AS (
    SELECT *,
        max(pos) OVER (PARTITION BY request_seq, date_key) > pos AS superseded,
        CASE WHEN regexp_full_match(date_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_key AS DATE) END AS t_date,
        CASE WHEN regexp_full_match(open, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(open AS DECIMAL(10,4)) END AS t_open,
        CASE WHEN regexp_full_match(high, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(high AS DECIMAL(10,4)) END AS t_high,
        CASE WHEN regexp_full_match(low, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(low AS DECIMAL(10,4)) END AS t_low,
        CASE WHEN regexp_full_match(close, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(close AS DECIMAL(10,4)) END AS t_close,
        CASE WHEN regexp_full_match(volume, '[+-]?[0-9]+') THEN TRY_CAST(volume AS BIGINT) END AS t_volume
    FROM numbered_entries
),
payload_entries AS (
    SELECT *,
        CASE WHEN superseded THEN 'superseded'
             WHEN t_date IS NULL THEN 'bad_date'
             WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
                  OR lower(open) = 'nan' OR lower(high) = 'nan' OR lower(low) = 'nan' OR lower(close) = 'nan'
                  THEN 'missing_value'
             WHEN NOT (regexp_full_match(open, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(high, '[+-]?[0-9]+(\.[0-9]+)?')
                       AND regexp_full_match(low, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(close, '[+-]?[0-9]+(\.[0-9]+)?'))
                  THEN 'bad_price'
             WHEN t_open IS NULL OR t_high IS NULL OR t_low IS NULL OR t_close IS NULL THEN 'price_out_of_range'
             WHEN t_volume IS NULL THEN 'bad_volume'
             WHEN t_volume <= 0 THEN 'non_positive_volume'
             WHEN length(symbol) > 10 THEN 'symbol_too_long'
        END AS reason
    FROM typed_entries
),
clean AS (
    SELECT request_seq, symbol, t_date AS date, t_open AS open, t_high AS high, t_low AS low, t_close AS close,
           t_volume AS volume
    FROM payload_entries WHERE reason IS NULL
)
