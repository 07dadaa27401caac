WITH names AS (
    SELECT text, list_distinct(regexp_extract_all(folded, '[a-z0-9]+')) AS words
    FROM $folded WHERE text IN (SELECT nome_sku FROM product_attributes)
), words AS (SELECT text, len(words) AS size, unnest(words) AS word FROM names)
SELECT a.text AS name_a, b.text AS name_b, count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM words a JOIN words b ON a.word = b.word AND a.text < b.text
GROUP BY ALL HAVING similarity >= 0.8
