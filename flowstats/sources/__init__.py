"""Readers for the flow tables and the delivered text log."""
