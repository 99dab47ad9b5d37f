"""Reports on unreconciled settlements: their causes, their amounts and the accounts to follow up."""
