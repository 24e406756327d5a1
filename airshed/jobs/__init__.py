"""Batch jobs that connect operators to their output tables and topics. Every job is safe to rerun."""
