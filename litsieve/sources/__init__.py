"""I/O for input tables, XML pages, the remote service and the stored corpus."""
