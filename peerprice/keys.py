"""Join and grouping keys for listings."""

# A route on one travel date. Benchmarks and flags are computed independently per market.
MARKET_KEYS = ("route_number", "departure_date")

# Blocking keys: rows can be comparable only if they match on all of these.
BLOCK_KEYS = (*MARKET_KEYS, "product")

# All columns used for matching. Rows with the same profile have the same peers.
PROFILE_KEYS = (*BLOCK_KEYS, "dep_min", "duration", "rating")

# Identifies a bus departure. Each search that returns it adds a snapshot.
DEPARTURE_KEYS = ("operator_name", *MARKET_KEYS, "departure_time")

# Identifies one extraction of a market's paginated search results.
SEARCH_KEYS = (*MARKET_KEYS, "extracted_at")

# Groups the focal rows that share a peer pool, using the column names of the result tables.
POOL_KEYS = (*MARKET_KEYS, "focal_departure_time", "focal_product")
