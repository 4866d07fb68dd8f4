-- The parked event with the highest position per address.
SELECT address, seq, ts, eventtype
FROM pending_log
QUALIFY seq = max(seq) OVER (PARTITION BY address)
