"""Statistical models of prices, demand and products, fitted on the cluster."""
