SELECT refund.terminal, refund.card_token, refund.paid_at AS refunded_at, refund.gross_amount, refund.txn_ref,
       origin.txn_ref AS origin_ref, origin.paid_at AS origin_at
FROM charges refund
LEFT JOIN charges origin
    ON origin.terminal = refund.terminal AND origin.card_token = refund.card_token
    AND origin.gross_amount = -refund.gross_amount AND origin.paid_at <= refund.paid_at
WHERE refund.gross_amount < 0
QUALIFY row_number() OVER (PARTITION BY refund ORDER BY origin.paid_at DESC, origin.txn_ref) = 1
