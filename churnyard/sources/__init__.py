"""Feed tables, landing folders and folder-backed named tables."""
