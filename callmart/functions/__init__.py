"""Column expressions for dates, money and hashing, using only built-in Spark functions."""
