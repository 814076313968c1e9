"""Model training and scoring: Spark ML estimators for the classic models and a data-parallel
dense network for the deep ones."""
