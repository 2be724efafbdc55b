"""Annotation stages, implemented as ``pyspark.ml`` transformers, and related row operations."""
