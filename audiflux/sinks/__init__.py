"""Writers: CSV, key-partitioned JSON streams, console previews, message
topics and named objects."""
