"""The jobs, grouped by subject: budget, spending, positions, targets, measures, services."""
