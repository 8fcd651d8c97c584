SELECT request_key AS tickers,
       json_extract_string(body, '$.name') AS asset_name,
       json_extract_string(body, '$.exchangeCode') AS exchange_code
FROM metadata_responses
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  AND list_contains(json_keys(body), 'name') AND list_contains(json_keys(body), 'exchangeCode')
  AND json_extract_string(body, '$.name') <> ''
  AND json_extract_string(body, '$.exchangeCode') <> ''
