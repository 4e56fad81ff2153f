"""Named jobs. Each takes a SparkSession and the folder holding the input
tables (plus optional parameters and an optional output folder) and returns
a DataFrame of its result."""
