"""Sources and sinks: landed tables, CSV, JDBC, seeds and table storage."""
