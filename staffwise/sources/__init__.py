"""Table specifications, raw readers, file and database sources, and versioned sinks."""
