-- The whole event log.
SELECT * FROM address_events
