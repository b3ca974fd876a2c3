"""Statistical models of provider payments, fitted and applied on Spark."""
