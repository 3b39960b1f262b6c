"""Charts and tables for the built-in dashboards, computed from raw telemetry."""
