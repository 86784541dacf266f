"""Readers and writers for typed tables, site files, uploads and the prediction log."""
