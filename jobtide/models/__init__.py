"""Models trained on and applied to the vacancy table using Spark."""
