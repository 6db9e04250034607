"""Jobs that write: the versioned table store, builds, refreshes, appends and exports."""
