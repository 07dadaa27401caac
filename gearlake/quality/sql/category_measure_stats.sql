SELECT categoria, measure, count(*) AS products, min(value)::DOUBLE AS minimum,
    max(value)::DOUBLE AS maximum, avg(value::DOUBLE) AS mean, median(value::DOUBLE) AS median
FROM $measure_values GROUP BY ALL
