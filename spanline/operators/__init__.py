"""DataFrame operators over valid-time tables and per-key timelines of periods."""
