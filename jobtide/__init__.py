"""Job-posting analytics on PySpark: load saved job-board responses, then report on demand."""

__version__ = "0.1.0"
