SELECT tender_id, shrtname AS store, mopdesc, txn_ref, business_day, charged AS amount, min(feed) AS feed
FROM pos_tender JOIN payments USING (txn_ref) LEFT JOIN sites ON site_code = admsite_code
WHERE tender_id NOT IN (SELECT tender_id FROM tenders)
  AND business_day = billdate::DATE AND charged = coalesce(baseamt, 0)
GROUP BY ALL
