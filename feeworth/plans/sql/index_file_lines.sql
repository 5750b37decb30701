-- One row per line of every index file, with the candidate headers and the cells under the first of each kind.
WITH split AS (
    SELECT file_id,
           [line FOR line IN regexp_split_to_array(ltrim(csv_text, chr(65279)), '\r?\n') IF line <> ''] AS lines
    FROM index_files
), records AS (
    SELECT file_id, line_no,
           [trim(trim(trim(cell), '"')) FOR cell IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,])*)', 1)] AS cells
    FROM (SELECT file_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM split)
), headers AS (
    SELECT file_id, cells AS names,
           [name FOR name IN cells IF name ILIKE '%date%'] AS date_headers,
           [name FOR name IN cells IF name NOT ILIKE '%date%' AND regexp_matches(lower(name), 'close|price')]
               AS close_headers
    FROM records
    WHERE line_no = 0
)
SELECT file_id, line_no, date_headers, close_headers,
       cells[list_position(names, date_headers[1])] AS date_text,
       if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d-[A-Za-z]{3}-\d{4}'),
          try_strptime(date_text, ['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y'])::DATE, NULL) AS trade_date,
       nullif(replace(cells[list_position(names, close_headers[1])], ',', ''), '') AS close_text
FROM records JOIN headers USING (file_id)
