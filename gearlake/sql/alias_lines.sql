-- The data lines of the CSV files that have both columns.
WITH files AS (
    SELECT file_id, landed_at, [
        [nullif(if(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field), '')
         FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') IF line <> ''
    ] AS lines
    FROM alias_files
), headed AS (
    SELECT *, [trim(regexp_replace(lower(strip_accents(name)), '[^a-z0-9]+', '-', 'g'), '-')
               FOR name IN lines[1]] AS header, unnest(lines[2:]) AS line
    FROM files
)
SELECT file_id, landed_at, line[list_position(header, 'codigo-fabricante')] AS codigo_fabricante,
    line[list_position(header, 'alias')] AS alias
FROM headed WHERE list_has_all(header, ['codigo-fabricante', 'alias'])
