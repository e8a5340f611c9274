"""Sources and sinks: catalog tables, landed store-API JSON, snapshots and versioned tables."""
