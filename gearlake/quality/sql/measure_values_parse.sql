SELECT row_id, measure,
    CASE WHEN coalesce(pointed, '') = '' THEN 'missing'
         WHEN value IS NOT NULL THEN 'ok'
         WHEN regexp_full_match(valor_atributo, ' *[+-]?[0-9]{1,3}([.][0-9]{3})+,[0-9]+ *')
         THEN 'recovered'
         ELSE 'rejected' END AS status,
    if(status = 'recovered', try_cast(translate(valor_atributo, ',.', '.') AS FLOAT), value) AS value
FROM $measure_rows
