-- Responses with is_good. json_valid lets trailing commas, NaN and Infinity pass, so they are looked for apart.
SELECT *,
       coalesce(status_code = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\[')
                AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i:nan|inf)'),
                false) AS is_good
FROM api_responses
