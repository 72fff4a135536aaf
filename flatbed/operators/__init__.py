"""DataFrame -> DataFrame operators; each composes built-in Spark expressions."""
