"""Data sources and sinks: the API, landing files, stored tables and the warehouse."""
