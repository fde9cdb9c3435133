"""Analytics built on the benchmark: flag reliability, recommended actions and market metrics."""
