"""Statistical models fitted on tick data aggregated with Spark."""
