"""Command-line interface. Each command takes a SparkSession, and its keyword-only parameters become CLI options."""
