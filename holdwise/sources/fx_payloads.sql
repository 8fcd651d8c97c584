SELECT json_extract_string(e, '$.date') AS dates,
       json_extract_string(e, '$.quote') AS currency_code,
       CAST(json_extract_string(e, '$.rate') AS DOUBLE) AS rate
FROM (
    SELECT unnest(CAST(body AS JSON[])) AS e
    FROM fx_responses
    WHERE json_valid(body) AND json_type(body) = 'ARRAY'
)
