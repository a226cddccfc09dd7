"""Reports on payrolls, pay lines, lookups and meetings."""
