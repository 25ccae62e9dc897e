WITH raw AS (
    SELECT doc_id, unnest(string_split(text, ' ')) AS term FROM documents),
c AS (SELECT doc_id, term, count(*) AS f FROM raw WHERE term <> '' GROUP BY doc_id, term),
nd AS (SELECT count(DISTINCT doc_id) AS n_docs FROM c),
dn AS (SELECT term, count(*) AS n FROM c GROUP BY term),
tf AS (SELECT doc_id, term, f, max(f) OVER (PARTITION BY doc_id) AS f_max FROM c)
SELECT tf.doc_id, tf.term, tf.f::BIGINT AS f, tf.f_max::BIGINT AS f_max, tf.f / tf.f_max AS tf,
       dn.n::BIGINT AS n, log2((SELECT n_docs FROM nd)::DOUBLE / dn.n) AS idf,
       (tf.f / tf.f_max) * log2((SELECT n_docs FROM nd)::DOUBLE / dn.n) AS tf_idf
FROM tf JOIN dn ON dn.term = tf.term
