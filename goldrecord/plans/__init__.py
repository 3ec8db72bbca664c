"""Jobs: each takes a Spark session and a folder of stored tables and returns a DataFrame."""
