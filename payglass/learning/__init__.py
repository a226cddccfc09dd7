"""Models that repair, rank, link and forecast payroll data."""
