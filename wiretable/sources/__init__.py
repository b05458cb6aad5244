"""Reading request and reply tables, and replaying stored replies."""
