-- Each spelling with its normalized key.
WITH keyed AS (
    SELECT address, lower(trim(regexp_replace(address, '[ \x09-\x0D]+', ' ', 'g'), ' ')) AS norm_key,
           count(*) AS events
    FROM address_events
    WHERE address IS NOT NULL
    GROUP BY address
)
SELECT *, count(*) OVER (PARTITION BY norm_key) AS spellings FROM keyed
