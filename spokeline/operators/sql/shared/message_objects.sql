-- A relation named messages, which the including statement defines, with each payload's JSON object as doc.
SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
FROM (SELECT *, try(decode(payload)) AS body FROM messages)
