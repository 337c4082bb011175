"""Statistical models of asking prices, fitted on Spark."""
