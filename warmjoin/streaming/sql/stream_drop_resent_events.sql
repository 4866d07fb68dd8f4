-- The first of each group of copies.
SELECT min(event_id) AS event_id, ts, address, eventtype FROM address_events GROUP BY ALL
