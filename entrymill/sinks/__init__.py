"""Writers for data files, page batches, single large files and published bundles."""
