SELECT dt_insert, id, count(*) AS source_rows, count(DISTINCT fabricante) AS makers,
    coalesce(stored, 0) AS target_rows,
    if(stored > 0, 'ambiguous_update', 'duplicate_insert') AS effect
FROM $feed_trims LEFT JOIN (SELECT id, count(*) AS stored FROM $stored_trims GROUP BY id) USING (id)
WHERE id IS NOT NULL GROUP BY ALL HAVING source_rows > 1
