WITH raw AS (SELECT doc_id, unnest(string_split(text, ' ')) AS term FROM documents),
c AS (SELECT doc_id, term, count(*) AS f FROM raw WHERE term <> '' GROUP BY doc_id, term)
SELECT doc_id, term, f::BIGINT AS f, f / max(f) OVER (PARTITION BY doc_id) AS tf FROM c
