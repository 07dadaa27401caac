SELECT marca, modelo,
    (row_number() OVER (
        PARTITION BY marca, modelo ORDER BY similarity DESC, other_marca, other_modelo))::INT AS rank,
    other_marca, other_modelo, shared_codes, similarity
FROM $vehicle_pairs QUALIFY rank <= 10
