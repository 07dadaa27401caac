-- One row per key of each object in the bodies that are arrays of objects; one for an empty object.
WITH arrays AS (
    SELECT response_id, fetched_at, try_cast(try_cast(body AS JSON) AS JSON[]) AS objects
    FROM api_responses
), objects AS (
    SELECT response_id, fetched_at, unnest(objects) AS object,
        generate_subscripts(objects, 1) AS position
    FROM arrays WHERE len([o FOR o IN objects IF json_type(o) = 'OBJECT']) = len(objects)
), fields AS (
    SELECT *, unnest(if(len(json_keys(object)) = 0, [NULL], json_keys(object))) AS field FROM objects
)
SELECT response_id, fetched_at, position, field,
    json_type(object, '/' || field) AS kind, json_extract_string(object, '/' || field) AS text
FROM fields
