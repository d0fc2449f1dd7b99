"""Spark-native engine for daily market bars, features and portfolio evaluation."""

__version__ = "0.1.0"
