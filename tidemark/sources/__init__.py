"""Sources and sinks: feed tables, CSV files, uploaded files, warehouse tables."""
