"""Data sources and sinks: tables, files, the prediction log and the model registry."""
