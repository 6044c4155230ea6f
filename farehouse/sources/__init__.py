"""Table storage: reads, writes and catalog registration."""
