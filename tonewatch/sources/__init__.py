"""Readers and writers: tables, CSV files, request bodies, the model store and the run log."""
