"""Clean, audit, enrich and warehouse motor-insurance policy records on Apache Spark."""

__version__ = "0.1.0"
