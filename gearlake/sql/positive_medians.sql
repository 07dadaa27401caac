-- The lower median of each category's positive values, per measure.
SELECT categoria, measure, list(value ORDER BY value)[(count(*) + 1) // 2] AS median
FROM $measure_values WHERE value > 0 GROUP BY categoria, measure
