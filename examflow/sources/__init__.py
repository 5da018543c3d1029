"""Readers: declared-schema table scans, file scans, web pages, feeds and workbooks."""
