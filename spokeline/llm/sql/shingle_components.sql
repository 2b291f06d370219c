WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[place:place + 4], ' ') FOR place IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT source, target
    FROM (SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
