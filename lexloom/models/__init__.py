"""Models (tables and parameters fitted to your data by Spark jobs) and the model store that persists them."""
