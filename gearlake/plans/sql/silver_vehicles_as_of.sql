SELECT * FROM $pull_winners
WHERE dt_insert <= TIMESTAMPTZ '2024-06-18 00:00:00+00'
QUALIFY dt_insert = max(dt_insert) OVER (PARTITION BY id)
