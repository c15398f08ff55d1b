WITH charge_pairs AS (
    SELECT one.store, one.gross_amount + two.gross_amount AS amount, one.paid_at,
           one.txn_ref AS first_ref, two.txn_ref AS second_ref
    FROM charges one JOIN charges two USING (terminal, card_token)
    WHERE one.gross_amount > 0 AND two.gross_amount > 0 AND one.txn_ref <> two.txn_ref
      AND two.paid_at > one.paid_at AND two.paid_at <= one.paid_at + INTERVAL 300 SECOND
),
fits AS (
    SELECT tender_id, first_ref, second_ref, abs(epoch_us(billdate) - epoch_us(paid_at)) AS apart
    FROM tenders JOIN charge_pairs USING (store, amount)
    WHERE txn_ref IS NULL AND apart <= 600000000
)
SELECT tender_id, first_ref, second_ref, count(*) OVER (PARTITION BY tender_id) AS pairs
FROM fits
QUALIFY row_number() OVER (PARTITION BY tender_id ORDER BY apart, first_ref, second_ref) = 1
