"""Sources and sinks: CSV drop files held as lines, raw file folders, and table writes."""
