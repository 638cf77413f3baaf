WITH responses AS {{checked_responses}},
kept AS (
  SELECT * FROM {{listing_elements}}
  WHERE response_id IN (SELECT max(response_id) FROM responses WHERE is_good GROUP BY fetch_id, page_no)
),
repeated AS (
  SELECT fetch_id FROM kept
  WHERE json_type(item, '$.id') = 'VARCHAR'
  GROUP BY fetch_id, item ->> 'id'
  HAVING count(DISTINCT page_no) > 1
)
SELECT fetch_id, min(run_date) AS run_date, count(*) AS requests, count(*) FILTER (NOT is_good) AS failed_requests,
       count(DISTINCT page_no) AS pages,
       count(DISTINCT page_no) - count(DISTINCT page_no) FILTER (is_good) AS lost_pages,
       (SELECT count(*) FROM kept WHERE kept.fetch_id = r.fetch_id) AS records,
       (SELECT count(*) FROM repeated WHERE repeated.fetch_id = r.fetch_id) AS repeated_assets
FROM responses r
GROUP BY fetch_id
