"""Writers: run folders, the latest-only folder, run partitions, catalog tables."""
