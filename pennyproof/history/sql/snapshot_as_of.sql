SELECT * FROM account_version_rows SEMI JOIN version_five_minutes_back USING (version_id)
