"""Models trained on the trip archive. Training and scoring are both Spark jobs, linked by a saved model."""
