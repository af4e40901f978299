"""Purchase lead-time, delivery-risk and material-shortage analytics on Apache Spark."""

__version__ = "0.1.0"
