"""Models trained on the tables. Spark aggregates rows into grouped counts before fitting."""
