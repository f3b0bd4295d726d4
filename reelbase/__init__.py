"""Film catalogue and award analytics on Apache Spark."""
