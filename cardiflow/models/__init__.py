"""Screening model training and inference: preprocessing, feature selection and classifiers."""
