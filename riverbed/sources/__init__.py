"""Sources and sinks: tables, text lines, delimited and JSON records, table appends."""
