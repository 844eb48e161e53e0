"""Film royalty accounting and retail market analysis on Apache Spark."""
