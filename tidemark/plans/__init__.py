"""End-to-end jobs composed from the operators: panel, history, forecast, loads."""
