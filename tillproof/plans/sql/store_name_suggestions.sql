-- DuckDB's edit distance counts bytes, so every character that occurs is first mapped to a single byte.
-- That holds for up to 127 different characters.
WITH typed(name) AS (
    (SELECT store FROM terminal_master UNION SELECT source_short_name FROM journal_export
     UNION SELECT site_name FROM pos_export)
    EXCEPT (FROM blanks UNION SELECT shrtname FROM sites UNION SELECT NULL)
),
spellings AS (
    SELECT name, translate(trim(name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
    FROM (FROM typed UNION SELECT shrtname FROM sites)
),
alphabet AS (
    SELECT string_agg(DISTINCT letter, '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM (SELECT unnest(string_split(spelling, '')) AS letter FROM spellings)
),
coded AS (SELECT name, translate(spelling, letters, bytes) AS code FROM spellings, alphabet),
closest AS (
    SELECT mistyped.name, site.name AS suggestion, levenshtein(mistyped.code, site.code)::INTEGER AS edits
    FROM (FROM coded SEMI JOIN typed USING (name)) mistyped, (FROM coded ANTI JOIN typed USING (name)) site
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY mistyped.name ORDER BY edits, site.name) = 1
)
SELECT name AS store, suggestion, edits FROM typed LEFT JOIN closest USING (name)
