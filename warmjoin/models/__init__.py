"""Jobs that fit models on the logs to reduce lookups and forecast demand."""
