"""Column builders. Everything here is a built-in Spark expression: no Python runs per row."""
