"""Sources and sinks: Parquet tables, text, JSON, JDBC, catalog, cells, Kafka, sockets."""
