"""Sources: table readers, landed event files, integer sources and sharded keyed streams."""
