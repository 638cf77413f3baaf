SELECT to_email, inserted_at,
       count(*) FILTER (condition = 'below') AS below, count(*) FILTER (condition = 'above') AS above,
       array_to_string(list(symbol ORDER BY abs(pct) DESC, symbol)[:5], ',') AS top_symbols,
       '<p>24h price changes outside your bands on ' || inserted_at || ':</p><ul>'
         || string_agg('<li>' || replace(replace(replace(symbol, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
                         || ': ' || pct || '%, ' || condition || ' its band</li>', '' ORDER BY abs(pct) DESC, symbol)
         || '</ul>' AS body
FROM {{config_band_alerts}}
GROUP BY to_email, inserted_at
