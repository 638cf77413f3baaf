WITH tries AS (
  SELECT *, row_number() OVER (PARTITION BY fetch_id, page_no ORDER BY response_id)::INT AS attempts
  FROM {{checked_responses}}
  WHERE vs_currency = 'usd'
)
SELECT fetch_id, page_no, attempts, response_id, status_code,
       json_array_length(CASE WHEN is_good THEN body END)::INT AS records,
       CASE WHEN is_good THEN NULL
            WHEN status_code IS NULL THEN 'no response'
            WHEN status_code <> 200 THEN 'API request failed with status code ' || status_code
            ELSE 'malformed body' END AS error_text
FROM tries
WHERE attempts <= 2
QUALIFY row_number() OVER (PARTITION BY fetch_id, page_no ORDER BY attempts = 1 AND is_good DESC, attempts DESC) = 1
