-- Merging delivery by delivery must end where a full rebuild does.
SELECT * FROM fct_payments
