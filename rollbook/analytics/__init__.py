"""Reports over loaded snapshots: changes, electorate, turnout, data quality and duplicates."""
