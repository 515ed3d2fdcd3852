"""Readers for the crew tables and writers for the published outputs."""
