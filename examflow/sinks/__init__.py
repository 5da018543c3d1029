"""Writers that can be rerun: overwrite-by-partition, skip-what-exists, keyed merges, dated CSV."""
