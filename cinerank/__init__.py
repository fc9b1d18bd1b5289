"""cinerank: rating prediction by collaborative filtering, as Spark DataFrame jobs."""

__version__ = "0.1.0"
