"""Writers: text and delimited outputs, per-initial and sharded layouts, table replacement and snapshots."""
