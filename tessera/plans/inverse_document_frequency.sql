WITH raw AS (SELECT doc_id, unnest(string_split(text, ' ')) AS term FROM documents),
c AS (SELECT DISTINCT doc_id, term FROM raw WHERE term <> ''),
nd AS (SELECT count(DISTINCT doc_id) AS n_docs FROM c)
SELECT term, count(*)::BIGINT AS n, log2((SELECT n_docs FROM nd)::DOUBLE / count(*)) AS idf
FROM c GROUP BY term
