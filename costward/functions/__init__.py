"""Native column expressions that compile into Spark's generated code."""
