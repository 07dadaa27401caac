SELECT alias, if(count(DISTINCT codigo_fabricante) > 1, 'ambiguous', 'repeated') AS kind,
    count(*) AS row_count, list_sort(list_distinct(list(codigo_fabricante))) AS codes
FROM code_aliases WHERE alias IS NOT NULL GROUP BY alias HAVING row_count > 1
