"""Composite join and grouping keys shared across the library."""

# Telemetry has no run id; it is matched to runs by scope and time range.
SCOPE_KEYS = ("system_under_test", "test_environment")
SERVICE_KEYS = (*SCOPE_KEYS, "service")

# Runs are only compared with other runs that share these keys.
HISTORY_KEYS = (*SCOPE_KEYS, "workload")

METRIC_SERIES_KEYS = (*SERVICE_KEYS, "metric", "label_set")
PANEL_SERIES_KEYS = ("dashboard", "instance", "panel_id", "series")
CONTAINER_KEYS = (*SCOPE_KEYS, "namespace", "pod", "container")

SIMULATION_KEYS = (*SCOPE_KEYS, "tool", "simulation")
REQUEST_SERIES_KEYS = ("tool", "simulation", "request_name")
