"""Data sources and sinks: files, catalog tables, the message broker and the serving database."""
