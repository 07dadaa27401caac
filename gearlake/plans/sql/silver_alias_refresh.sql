SELECT codigo_fabricante, alias, dt_insert FROM code_aliases
