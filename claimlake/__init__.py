"""A Spark-based data lake for XML declarations of sound recording rights."""

__version__ = "0.1.0"
