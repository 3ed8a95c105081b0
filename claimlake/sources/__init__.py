"""Data sources and sinks: the inbox, CSV exports, extracts, lake tables and the outbox."""
