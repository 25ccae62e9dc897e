SELECT molecule_id,
       sum(CASE WHEN upper(trim(element)) = 'C' THEN 1 ELSE 0 END)::BIGINT AS c,
       sum(CASE WHEN upper(trim(element)) = 'H' THEN 1 ELSE 0 END)::BIGINT AS h,
       sum(CASE WHEN upper(trim(element)) = 'O' THEN 1 ELSE 0 END)::BIGINT AS o,
       sum(CASE WHEN upper(trim(element)) = 'N' THEN 1 ELSE 0 END)::BIGINT AS n
FROM atoms GROUP BY molecule_id
