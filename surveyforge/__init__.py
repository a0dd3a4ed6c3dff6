"""Spark jobs that turn free-text survey answers into labelled training data and evaluated classifiers."""

__version__ = "0.1.0"
