SELECT version_id
FROM account_versions
WHERE epoch_us(committed_at) <= (SELECT max(epoch_us(committed_at)) - 300000000 FROM account_versions)
ORDER BY committed_at DESC, version_id DESC
LIMIT 1
