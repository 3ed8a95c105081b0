"""Reports on an extract. Each report takes a SparkSession and the extract directory."""
