"""Table sources and sinks: declared schemas, extracts, the store and its layouts."""
