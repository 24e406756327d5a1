"""Reusable DataFrame patterns that handle data skew from hot keys."""
