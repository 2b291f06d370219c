-- The schemaless messages with their JSON text as doc, which is null if there is none.
SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS doc
FROM (SELECT *, try(decode(payload)) AS body FROM text_messages)
