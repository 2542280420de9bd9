"""Patient similarity, outcome prediction by voting, and evaluation on clinical records in Spark."""

__version__ = "0.1.0"
