SELECT terminal, card_token, paid_at, gross_amount, txn_ref, lag(txn_ref) OVER alike AS earlier_ref,
       TRY_CAST(date_diff('second', lag(paid_at) OVER alike, paid_at) AS INTEGER) AS seconds_apart
FROM charges
WHERE gross_amount > 0
WINDOW alike AS (PARTITION BY terminal, card_token, gross_amount ORDER BY paid_at, txn_ref)
QUALIFY earlier_ref <> txn_ref AND seconds_apart <= 120
