-- Events under their address.
SELECT *, address AS record_key FROM address_events WHERE address IS NOT NULL
