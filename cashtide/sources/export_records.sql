-- Every record of the CSV exports with its reason for rejection, if any, and in "value" the fields of
-- its feed's columns in the order listed here.
WITH feeds(feed, text_headers, number_headers) AS (
    VALUES ('ledger',
            ['Ref Nbr', 'Company', 'Company ID', 'Cust ID', 'Customer Name', 'BU Leader', 'Collection Agent', 'Data'],
            ['Doc Date', 'Due Date', 'Collection Date', 'Collection Amount', 'DSO (days)']),
           ('plan',
            ['BFC', 'SFC', 'Billing Customer ID', 'Unique ID', 'Customer Name1'],
            ['Jul''24 Fcst', 'Aug''24 Fcst', 'Sep''24 Fcst', 'Oct''24 Fcst']),
           ('mapping',
            ['BFC', 'SFC', 'Billing Customer ID', 'Unique ID', 'Customer Name1', 'Customer Name', 'Ext. Ref.'],
            [])
), decoded AS (
    SELECT file_name, line_no,
           array_to_string([chr(('0x' || byte)::INT)
                            FOR byte IN regexp_extract_all(regexp_replace(hex(raw_bytes), '0D$', ''), '..')],
                           '') AS line
    FROM export_lines
), split AS (
    SELECT file_name, line_no, split_part(file_name, '/', 1) AS feed,
           len(regexp_extract_all(line, '"')) % 2 = 1 AS has_open_quote,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*"?)*)', 1)] AS fields
    FROM decoded WHERE line <> ''
), headed AS (
    SELECT *, first(fields) OVER file AS header FROM split
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER file > 1
), bound AS (
    SELECT *,
           [CASE WHEN field NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                 THEN field END
            FOR field IN [fields[list_position(header, name)] FOR name IN text_headers || number_headers]] AS value
    FROM headed LEFT JOIN feeds USING (feed)
)
SELECT file_name, line_no, feed, value,
       CASE WHEN text_headers IS NULL OR list_sort(text_headers || number_headers)
                 <> list_sort([name FOR name IN header IF list_contains(text_headers || number_headers, name)])
            THEN 'bad_header'
            WHEN has_open_quote OR len(fields) <> len(header) THEN 'bad_shape'
            WHEN len([number FOR number IN value[len(text_headers) + 1:]
                      IF NOT regexp_full_match(number, '-?[0-9]{1,15}(\.[0-9]+)?')]) > 0 THEN 'bad_number'
       END AS reason
FROM bound
