"""DataFrame operators.  None collects rows to the driver; all are built-in Spark."""
