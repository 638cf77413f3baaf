-- The array elements of good responses.
SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1)::INT AS pos
FROM (
  SELECT * EXCLUDE (body), json_extract(CASE WHEN is_good THEN body END, '$[*]') AS items FROM {{checked_responses}}
)
