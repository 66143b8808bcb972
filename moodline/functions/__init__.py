"""Column expressions for text, JSON, time and binary data, using built-in Spark functions."""
