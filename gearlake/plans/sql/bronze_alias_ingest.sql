-- The load time is left out, since it differs from run to run.
SELECT file_id, codigo_fabricante, alias FROM $alias_lines
