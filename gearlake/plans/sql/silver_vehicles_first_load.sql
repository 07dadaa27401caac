SELECT * FROM $pull_winners QUALIFY dt_insert = max(dt_insert) OVER (PARTITION BY id)
