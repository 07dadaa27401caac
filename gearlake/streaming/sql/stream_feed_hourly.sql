SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS records,
    count(*) FILTER (ano || complemento || codigo_fabricante || marca || modelo IS NULL) AS keyless,
    count(*) FILTER (received_at > dt_insert + INTERVAL 24 HOUR) AS late,
    min(dt_insert) AS oldest_pull
FROM vehicle_feed GROUP BY ALL
