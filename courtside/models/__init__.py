"""Model preparation, training, tuning, evaluation and persistence on Spark MLlib."""
