"""File scans, sinks and shared working folders."""
