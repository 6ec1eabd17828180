"""Table readers and append-only stores."""
