"""The jobs, each a function of a Spark session and a folder of tables."""
