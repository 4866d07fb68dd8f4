-- The response log, unchanged by its way through Avro files.
SELECT seq, ts, address, lat, lng FROM lookup_responses
