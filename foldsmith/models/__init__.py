"""Model training, persistence and scoring. Extends MLlib with folds, early stopping and feature preparation."""
