"""DataFrame transformations that work with arbitrary key, payload and value columns."""
