"""Readers and writers: typed table scans, cell-table storage, exported rows and corpora."""
