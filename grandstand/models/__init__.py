"""Viewer behaviour and traffic models, trained and applied on Spark."""
