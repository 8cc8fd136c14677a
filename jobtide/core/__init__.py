"""Domain-independent Spark utilities and algorithms."""
