WITH forms AS (
    SELECT terminal,
           regexp_replace(regexp_replace(
               translate(terminal, 'abcdefghijklmnopqrstuvwxyz'' ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
               '\.0$', ''), '^0+', '') AS loose
    FROM (SELECT terminal FROM payments UNION SELECT terminal FROM homes)
),
strays AS (FROM (FROM payments ANTI JOIN homes USING (feed, terminal)) JOIN forms USING (terminal)),
listed AS (FROM homes JOIN forms USING (terminal) WHERE loose <> '')
SELECT feed, strays.terminal, listed.terminal AS listed_terminal, listed.store,
       count(*) AS payments, sum(amount)::DECIMAL(18, 2) AS amount
FROM strays JOIN listed USING (feed, loose)
GROUP BY ALL
