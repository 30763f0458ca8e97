"""Sources and sinks: raw feeds with declared schemas, files, published tables."""
