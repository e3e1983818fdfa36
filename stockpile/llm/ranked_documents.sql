-- The 20 best documents for every benchmark item, scored term by term.
WITH document_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
),
item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
occurrences AS (SELECT doc_id, term, count(*) AS tf FROM document_terms GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM occurrences GROUP BY ALL),
totals AS (SELECT count(*) AS documents, sum(n)::BIGINT AS terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM occurrences, totals GROUP BY term, documents
),
penalties AS (SELECT doc_id, 75 + (25 * n * documents) // terms AS m FROM lengths, totals),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM item_terms JOIN weights USING (term) JOIN occurrences USING (term) JOIN penalties USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER best_first AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best_first AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 20
