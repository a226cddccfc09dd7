"""Readers for landed source data: tables, release files, pages, probes and invites."""
