"""Sources and sinks: line tables, text files, parsed records, tab-separated outputs."""
