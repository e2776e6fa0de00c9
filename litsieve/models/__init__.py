"""Classifiers for corpus inclusion, and other models trained on citations."""
