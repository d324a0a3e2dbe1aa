"""Trip analytics, census income models and vector reductions on Apache Spark."""

__version__ = "0.1.0"
