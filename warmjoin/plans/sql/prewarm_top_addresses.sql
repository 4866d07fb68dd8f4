-- The 500 uncached addresses with the most events.
WITH cached AS (
    SELECT * FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL
),
found AS (
    SELECT DISTINCT query_text, lat, lng
    FROM gazetteer g
    WHERE pos = (SELECT min(pos) FROM gazetteer WHERE query_text = g.query_text)
      AND lat IS NOT NULL AND lng IS NOT NULL
),
uncached AS (
    SELECT * FROM address_events ANTI JOIN cached USING (address) WHERE address IS NOT NULL
),
ranked AS (
    SELECT *, (row_number() OVER busiest)::INT AS priority,
           sum(events) OVER busiest / sum(events) OVER () AS covered_share
    FROM (SELECT address, count(*) AS events FROM uncached GROUP BY address)
    WINDOW busiest AS (ORDER BY events DESC, address)
)
SELECT address, priority, events, covered_share, lat, lng
FROM ranked LEFT JOIN found ON query_text = address || ',Germany'
WHERE priority <= 500
