"""Model training and scoring with MLlib."""
