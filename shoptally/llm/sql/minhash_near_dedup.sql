WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), doc_words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM docs
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT *, string_agg(word, ' ') OVER (
              PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
          FROM doc_words)
    WHERE place = 1 OR place + 4 <= n_words
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS target FROM docs
    UNION
    SELECT one, target FROM links JOIN reached ON doc_id = other WHERE target < one
)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(target) AS component_id,
       doc_id = min(target) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
