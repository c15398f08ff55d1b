-- The terms that the cross-checks build on, as common table expressions over the input tables.
blanks(cell) AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
                   'nan', 'NaN', '-nan', '-NaN', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'])
),
amount_cells(cell) AS (
    SELECT unnest([net_amount, gross_amount]) FROM card_net
    UNION SELECT unnest([domestic_amt, intnl_amt]) FROM card_split
    UNION SELECT invoice_amt FROM finance
    UNION SELECT amount FROM wallet
    UNION SELECT balance_sum FROM journal_export
    UNION SELECT collection_amt FROM pos_export
),
-- Each amount cell read as a number, as a person would read it, and as a token sum.
readings AS (
    SELECT cell, read[1] AS number, read[2] AS plain, coalesce(list_sum(read[3:]), 0) AS token_sum
    FROM (
        SELECT cell,
               [CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]{1,12}(\.[0-9]*)?|\.[0-9]+) *')
                     THEN CAST(trim(text) AS DECIMAL(18, 2)) END
                FOR text IN [cell, translate(cell, ''',', '')]
                            || regexp_extract_all(replace(cell, '''', ''), '[0-9]+\.[0-9]+')] AS read
        FROM amount_cells
    )
),
provider_rows AS (
    SELECT 'card_net' AS feed,
           CASE WHEN tid NOT IN (FROM blanks) THEN nullif(replace(tid, '''', ''), '') END AS terminal,
           CASE WHEN regexp_full_match(
                    tran_date, '\d{4}-\d\d?-\d\d?|(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}) \d\d?:\d\d?:\d\d?')
                THEN try_strptime(tran_date, ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d'])
           END AS moment,
           coalesce(net.number, 0) AS amount, txn_ref, received_at, [net_amount] AS cells,
           gross.number AS gross, gross.number - net.number AS fee, card_token,
           coalesce(gross.number, net.plain, 0) AS charged
    FROM card_net
    LEFT JOIN readings net ON net.cell = net_amount
    LEFT JOIN readings gross ON gross.cell = gross_amount
    UNION ALL
    SELECT 'card_split', CASE WHEN terminal_number NOT IN (FROM blanks) THEN terminal_number END, file_day,
           coalesce(domestic.number, 0) + coalesce(abroad.number, 0), txn_ref, received_at,
           [domestic_amt, intnl_amt], NULL, NULL, NULL, coalesce(domestic.plain, 0) + coalesce(abroad.plain, 0)
    FROM card_split
    LEFT JOIN readings domestic ON domestic.cell = domestic_amt
    LEFT JOIN readings abroad ON abroad.cell = intnl_amt
    UNION ALL
    SELECT 'finance', CASE WHEN supplier_id NOT IN (FROM blanks) THEN supplier_id END,
           try_strptime(regexp_extract(replace(invoice_date, '''', ''), '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y'),
           coalesce(number, 0), txn_ref, received_at, [invoice_amt], NULL, NULL, NULL, coalesce(plain, 0)
    FROM finance LEFT JOIN readings ON cell = invoice_amt
    UNION ALL
    SELECT 'wallet', CASE WHEN original_mid NOT IN (FROM blanks) THEN nullif(replace(original_mid, '''', ''), '') END,
           try_strptime(regexp_extract(replace(transaction_date, '''', ''), '^\d\d?-\d\d?-\d{4} \d\d?:\d\d?:\d\d?$'),
                        '%d-%m-%Y %H:%M:%S'),
           coalesce(token_sum, 0), txn_ref, received_at, [amount], NULL, NULL, NULL, coalesce(plain, token_sum, 0)
    FROM wallet LEFT JOIN readings ON cell = amount
),
listings AS (
    SELECT row_no, feed,
           CASE WHEN terminal NOT IN (FROM blanks) THEN terminal END AS terminal,
           CASE WHEN store NOT IN (FROM blanks) THEN store END AS store,
           row_no = min(row_no) OVER (PARTITION BY feed, terminal) AS is_first,
           coalesce(store NOT IN (FROM blanks) AND NOT (feed = 'card_split' AND store = '0x2a'), false) AS usable
    FROM terminal_master
),
homes AS (
    SELECT feed, terminal, store FROM listings
    WHERE is_first AND terminal IS NOT NULL AND feed IN ('card_net', 'card_split', 'finance', 'wallet')
),
applied_listings AS (SELECT * FROM listings WHERE is_first OR feed IN ('card_split', 'finance')),
payments AS (
    SELECT feed, terminal, store, CAST(moment AS DATE) AS business_day,
           CASE WHEN feed IN ('card_net', 'wallet') THEN moment END AS paid_at,
           CAST(amount AS DECIMAL(18, 2)) AS amount,
           CASE WHEN txn_ref NOT IN (FROM blanks) THEN txn_ref END AS txn_ref,
           received_at, cells, gross, fee, card_token, CAST(charged AS DECIMAL(18, 2)) AS charged
    FROM provider_rows LEFT JOIN homes USING (feed, terminal)
    WHERE year(moment) >= 1900 OR feed = 'card_split'
),
charges AS (
    SELECT DISTINCT terminal, card_token, paid_at, gross AS gross_amount, txn_ref, store
    FROM payments
    WHERE terminal IS NOT NULL AND card_token NOT IN (FROM blanks) AND gross IS NOT NULL AND txn_ref IS NOT NULL
),
tenders AS (
    SELECT pos_tender.*, shrtname AS store, site_code IS NOT NULL AS known_site,
           CAST(billdate AS DATE) AS business_day, coalesce(baseamt, 0) AS amount
    FROM pos_tender LEFT JOIN sites ON site_code = admsite_code
    WHERE mopdesc IN ('Credit Card', 'Paytm_EDC_1') AND billdate IS NOT NULL
),
postings AS (
    SELECT CASE WHEN source_short_name NOT IN (FROM blanks) THEN source_short_name END AS store,
           file_day AS business_day, coalesce(number, 0) AS amount, received_at
    FROM journal_export LEFT JOIN readings ON cell = balance_sum
    WHERE ledger = 'Credit Card Receivable' AND entry_type_long = 'POS Journal'
),
takings AS (
    SELECT site_name AS store, file_day AS business_day, coalesce(number, 0) AS amount
    FROM pos_export LEFT JOIN readings ON cell = collection_amt
    WHERE mop IN ('Credit Card', 'Paytm_EDC_1') AND site_name NOT IN (FROM blanks)
),
-- Each business day, and when the first row of that day was received.
business_days AS (
    SELECT business_day, min(received_at) AS received_at
    FROM (SELECT business_day, received_at FROM payments
          UNION ALL SELECT business_day, received_at FROM tenders
          UNION ALL SELECT business_day, received_at FROM postings)
    GROUP BY business_day
),
-- Every amount that counts for a store, once for each time that it counts.
entries AS (
    SELECT feed, business_day, listing.store, amount, received_at
    FROM payments JOIN applied_listings listing USING (feed, terminal) WHERE usable
    UNION ALL SELECT 'pos', business_day, store, amount, received_at FROM tenders WHERE store IS NOT NULL
    UNION ALL SELECT 'journal', business_day, store, amount, received_at FROM postings WHERE store IS NOT NULL
    UNION ALL SELECT feed, business_day, store, 0, received_at FROM listings, business_days
              WHERE feed = 'card_split' AND usable
),
-- The report as it was first published, and as it is in the end.
editions AS (
    SELECT edition, business_day, store,
           CAST(sum(if(feed = 'pos', amount, 0)) AS DECIMAL(18, 2)) AS pos_total,
           CAST(sum(if(feed = 'journal', amount, 0)) AS DECIMAL(18, 2)) AS journal_total,
           CAST(sum(if(feed = 'card_net', amount, 0)) AS DECIMAL(18, 2)) AS card_net_total,
           CAST(sum(if(feed = 'card_split', amount, 0)) AS DECIMAL(18, 2)) AS card_split_total,
           CAST(sum(if(feed = 'finance', amount, 0)) AS DECIMAL(18, 2)) AS finance_total,
           CAST(sum(if(feed = 'wallet', amount, 0)) AS DECIMAL(18, 2)) AS wallet_total,
           CAST(sum(if(feed IN ('pos', 'journal'), 0, amount)) AS DECIMAL(18, 2)) AS received_total,
           bool_or(feed = 'pos') AS in_pos, bool_or(feed = 'journal') AS in_journal,
           CAST(pos_total + journal_total - received_total AS DECIMAL(18, 2)) AS gap,
           CAST(if(in_pos AND in_journal, gap, 0) AS DECIMAL(18, 2)) AS difference
    FROM entries, (VALUES ('published'), ('final')) AS kinds(edition)
    WHERE edition = 'final' OR received_at < TIMESTAMP '2023-12-29 12:00:00'
    GROUP BY edition, business_day, store
),
store_days AS (SELECT * EXCLUDE (edition) FROM editions WHERE edition = 'final'),
report AS (SELECT * EXCLUDE (in_pos, in_journal, gap) FROM store_days)
