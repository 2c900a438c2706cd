"""Data sources and sinks: landing files, warehouse tables and scratch storage."""
