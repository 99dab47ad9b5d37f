SELECT * FROM fct_settlements WHERE is_reconciled = false
