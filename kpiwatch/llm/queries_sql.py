"""DuckDB versions of the corpus queries expressible in SQL, using views named after the tables."""

from string import ascii_lowercase, ascii_uppercase

_TERM = rf"""
unnest(regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                          '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
"""

BM25_TOP_DOCUMENTS = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM} FROM documents) GROUP BY ALL
),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM postings),
norms AS (
    SELECT doc_id, 25 + 75 * sum(tf) * docs // terms AS m
    FROM postings, corpus GROUP BY doc_id, docs, terms
),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, docs
),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERM} FROM benchmark)
    JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
