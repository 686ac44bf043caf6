"""Text analytics and popularity prediction for petition boards, built on PySpark."""

__version__ = "0.1.0"
