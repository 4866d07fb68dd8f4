-- Each address with its candidates in the gazetteer.
SELECT address, address || ',Germany' AS query_text,
       count(pos) OVER (PARTITION BY address) AS candidates, pos, lat, lng
FROM (SELECT DISTINCT address FROM address_events WHERE address IS NOT NULL)
LEFT JOIN (SELECT DISTINCT * FROM gazetteer) g ON g.query_text = address || ',Germany'
QUALIFY row_number() OVER (PARTITION BY address ORDER BY pos) = 1
