"""Column expressions for the platform's text conventions, using only built-in Spark functions."""
