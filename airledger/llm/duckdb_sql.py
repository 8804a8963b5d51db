"""Reference DuckDB queries used in tests to verify corpus operations expressible in plain SQL."""

EXACT_COPY_GROUPS = r"""
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY plain ORDER BY length(whole) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY plain) AS group_size,
       doc_id = keep_id AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS whole,
             regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS plain
      FROM documents)
"""
