"""Row-level building blocks: Spark SQL expressions for text and arrays, and small Arrow kernels."""
