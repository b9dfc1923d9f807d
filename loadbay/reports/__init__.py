"""Reports on the feeds, the files, the error table and the loaded data."""
