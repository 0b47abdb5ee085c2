"""Classifier configuration, forest model, training and scoring."""
