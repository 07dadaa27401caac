WITH RECURSIVE adjacent AS MATERIALIZED (FROM $adjacent_codes), reach(code, origin) AS (
    SELECT code, code FROM adjacent
    UNION SELECT neighbour, origin FROM reach JOIN adjacent USING (code)
), members AS (
    SELECT code AS codigo_fabricante, min(origin) AS family FROM reach GROUP BY code
), sizes AS (
    SELECT family, count(DISTINCT codigo_fabricante) AS family_codes,
        count(DISTINCT alias) AS family_aliases
    FROM members JOIN code_aliases USING (codigo_fabricante) GROUP BY family
)
SELECT * FROM members JOIN sizes USING (family)
