"""Data sources and sinks: raw tables, stored facts and temporary staging storage."""
