WITH keys(source_table, source_column, raw_value, cleaned) AS (
    SELECT 'card_net', 'tid', tid, replace(tid, '''', '') FROM card_net
    UNION ALL SELECT 'card_split', 'terminal_number', terminal_number, terminal_number FROM card_split
    UNION ALL SELECT 'finance', 'supplier_id', supplier_id, supplier_id FROM finance
    UNION ALL SELECT 'wallet', 'original_mid', original_mid, replace(original_mid, '''', '') FROM wallet
    UNION ALL SELECT 'journal_export', 'source_short_name', source_short_name, source_short_name FROM journal_export
    UNION ALL SELECT 'pos_export', 'site_name', site_name, site_name FROM pos_export
),
dates(source_table, source_column, raw_value, moment) AS (
    SELECT 'card_net', 'tran_date', tran_date,
           try_strptime(tran_date, ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S', '%Y-%m-%d'])
    FROM card_net
    UNION ALL
    SELECT 'finance', 'invoice_date', invoice_date, try_strptime(replace(invoice_date, '''', ''), '%d/%m/%Y')
    FROM finance
    UNION ALL
    SELECT 'wallet', 'transaction_date', transaction_date,
           try_strptime(replace(transaction_date, '''', ''), '%d-%m-%Y %H:%M:%S')
    FROM wallet
),
amounts(source_table, source_column, raw_value) AS (
    SELECT 'card_net', 'net_amount', net_amount FROM card_net
    UNION ALL SELECT 'card_split', 'domestic_amt', domestic_amt FROM card_split
    UNION ALL SELECT 'card_split', 'intnl_amt', intnl_amt FROM card_split
    UNION ALL SELECT 'finance', 'invoice_amt', invoice_amt FROM finance
    UNION ALL SELECT 'wallet', 'amount', amount FROM wallet
    UNION ALL SELECT 'journal_export', 'balance_sum', balance_sum FROM journal_export
    UNION ALL SELECT 'pos_export', 'collection_amt', collection_amt FROM pos_export
)
SELECT *, count(*) AS cells
FROM (
    SELECT source_table, source_column, raw_value, 'missing_key' AS problem
    FROM keys
    WHERE raw_value IS NULL OR raw_value IN (FROM blanks) OR cleaned = ''
    UNION ALL
    SELECT source_table, source_column, raw_value, 'bad_date'
    FROM dates
    WHERE moment IS NULL OR year(moment) < 1900
       OR NOT regexp_full_match(replace(raw_value, '''', ''), '[-/0-9]+( [:0-9]+)?')
    UNION ALL
    SELECT source_table, source_column, raw_value, 'bad_amount'
    FROM amounts JOIN readings ON cell = raw_value
    WHERE raw_value NOT IN (FROM blanks)
      AND if(source_table = 'wallet', NOT regexp_matches(replace(raw_value, '''', ''), '\d\.\d'), number IS NULL)
)
GROUP BY ALL
