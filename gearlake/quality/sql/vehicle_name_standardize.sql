SELECT * FROM $standard_names
