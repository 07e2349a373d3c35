"""DataFrame operators for cleaned records, independent of storage paths and file formats."""
