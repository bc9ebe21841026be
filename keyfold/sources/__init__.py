"""Reading and writing logs, raw requests and framed binary records."""
