"""Readers for landed CRM exports: record tables, raw response pages, run events."""
