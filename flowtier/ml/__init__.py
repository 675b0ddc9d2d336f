"""Classifiers: an MLlib random forest and a data-parallel neural network."""
