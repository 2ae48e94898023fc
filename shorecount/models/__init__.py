"""Models trained on the tables. Spark aggregates the data, and solvers run only on the summaries."""
