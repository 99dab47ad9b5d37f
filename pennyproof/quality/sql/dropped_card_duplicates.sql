SELECT dropped.* EXCLUDE (copies, place), kept.posted_date AS kept_date, kept.gross_amount AS kept_amount,
       (dropped.posted_date, dropped.account_id, dropped.merchant_name, dropped.gross_amount, dropped.currency,
        dropped.channel, dropped.status)
       IS NOT DISTINCT FROM
       (kept.posted_date, kept.account_id, kept.merchant_name, kept.gross_amount, kept.currency,
        kept.channel, kept.status) AS is_exact_copy
FROM ranked_card_copies AS dropped
JOIN ranked_card_copies AS kept ON kept.txn_id IS NOT DISTINCT FROM dropped.txn_id
WHERE kept.place = 1 AND dropped.place > 1
