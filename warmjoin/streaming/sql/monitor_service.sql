-- How many records pass each stage of a service that parks one event per address.
WITH probes AS (
    SELECT * FROM address_events WHERE address IS NOT NULL
),
uncached AS (
    SELECT * FROM probes
    ANTI JOIN (SELECT address FROM cache_snapshot WHERE lat IS NOT NULL AND lng IS NOT NULL) USING (address)
),
accepted AS (
    SELECT * FROM lookup_responses r
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND ts > (SELECT min(ts) FROM uncached WHERE address = r.address)
),
misses AS (
    SELECT count(*) AS n FROM uncached e
    WHERE NOT EXISTS (SELECT 1 FROM accepted WHERE address = e.address AND ts <= e.ts)
)
SELECT 'probes' AS stage, count(*) AS row_count FROM probes
UNION ALL SELECT 'hits', (SELECT count(*) FROM probes) - n FROM misses
UNION ALL SELECT unnest(['misses', 'requests', 'pending']), n FROM misses
UNION ALL SELECT 'resolved', count(*) FROM accepted
