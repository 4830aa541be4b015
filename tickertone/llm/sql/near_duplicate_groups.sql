WITH RECURSIVE lowered AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT doc_id, unnest(list_distinct(
        list_transform(range(1, greatest(len(words) - 1, 2)), lambda i: words[i:i + 2])
    )) AS shingle
    FROM lowered WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT one.doc_id AS here, other.doc_id AS there, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT here, there
    FROM overlapping JOIN sizes one ON one.doc_id = here JOIN sizes other ON other.doc_id = there
    WHERE 100 * shared >= 90 * (one.n_shingles + other.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, there FROM reachable JOIN links ON here = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id,
    if(n_shingles > 0, min(doc_id) OVER (PARTITION BY text), doc_id) AS representative_id
FROM documents JOIN sizes USING (doc_id) JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles, text
