"""Classifier training, selection, explanation, persistence and scoring."""
